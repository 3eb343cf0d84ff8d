WITH $catalog
SELECT DISTINCT lookup_id, code, coalesce(product_name, 'N/A') AS product_name,
       coalesce(nullif(letter, ''), 'unknown') AS nutriscore_grade,
       ['success', 'success', 'warning', 'warning', 'danger', 'secondary'][grade_no] AS nutriscore_color,
       coalesce(categories, '') AS categories, coalesce(ingredients_text, 'N/A') AS ingredients_text,
       coalesce(brands, 'N/A') AS brands, coalesce(image_url, '') AS image_url,
       energy_100g, fat_100g, carbohydrates_100g, proteins_100g, salt_100g, sugars_100g, fiber_100g, sodium_100g
FROM product_lookups JOIN catalog ON code = product_ref
