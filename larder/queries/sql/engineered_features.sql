WITH $catalog
SELECT code, product_name, brands, main_category, ingredients_text,
       CASE WHEN ingredients_text IS NOT NULL THEN filtered END AS ingredients_filtered, nutriscore_grade,
       energy_100g, proteins_100g, carbohydrates_100g, fat_100g, sugars_100g, salt_100g, packaging, image_url,
       concat_ws(' ', product_name, main_category, ingredients_text) AS content_text,
       regexp_replace(lower(main_category), '[^a-z,\t-\r ]', '', 'g') AS content_filtered,
       contains(filtered, 'gluten')::INT AS contains_gluten, contains(filtered, 'milk')::INT AS contains_milk,
       contains(filtered, 'eggs')::INT AS contains_eggs, contains(filtered, 'nuts')::INT AS contains_nuts,
       contains(filtered, 'peanuts')::INT AS contains_peanuts, contains(filtered, 'soy')::INT AS contains_soy,
       contains(filtered, 'fish')::INT AS contains_fish, contains(filtered, 'shellfish')::INT AS contains_shellfish,
       contains(filtered, 'sesame')::INT AS contains_sesame, $healthy_score AS healthy_score
FROM catalog
