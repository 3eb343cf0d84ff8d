texts AS (SELECT code AS id, regexp_extract_all(lower(ingredients_text), $word) AS tokens FROM products),
$ingredient_vocabulary
