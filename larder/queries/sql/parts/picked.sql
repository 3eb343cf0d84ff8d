$catalog,
entries AS (
    SELECT basket_id, len(product_codes) AS entry_count, unnest(product_codes) AS code,
           generate_subscripts(product_codes, 1) AS place
    FROM baskets
),
picked AS (SELECT * FROM (SELECT basket_id, code, min(place) AS place FROM entries GROUP BY ALL)
JOIN catalog USING (code)),
picked_amounts AS (
    SELECT basket_id, code, place, nutrient, amount
    FROM picked UNPIVOT INCLUDE NULLS (amount FOR nutrient IN (
        energy_100g, fat_100g, saturated_fat_100g, carbohydrates_100g, sugars_100g, fiber_100g, proteins_100g,
        salt_100g,
        sodium_100g))
)
