extracted AS (
    SELECT * REPLACE (lower(countries_tags) AS countries_tags)
    FROM product_dump
    WHERE regexp_matches(lower(countries_tags), 'morocco|egypt|spain|france|united-states')
      AND COLUMNS(['product_name', 'image_url', 'ingredients_text', 'categories', 'brands', 'nutriscore_score',
                   'nutriscore_grade', 'energy_100g', 'fat_100g', 'sugars_100g', 'proteins_100g', 'salt_100g']) <> ''
)
