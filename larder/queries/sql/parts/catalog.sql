finite_products AS (
    SELECT COLUMNS(lambda name: NOT regexp_matches(name, '_100g|_score')),
           CASE WHEN isfinite(COLUMNS('_100g|_score')) THEN COLUMNS('_100g|_score') END
    FROM products
),
catalog AS (
    SELECT *,
           lower(nutriscore_grade) AS letter,
           coalesce(list_position(['a', 'b', 'c', 'd', 'e'], letter), 6) AS grade_no,
           coalesce([lower(tag) FOR tag IN countries_tags IF tag IS NOT NULL], []) AS markets,
           coalesce(lower(ingredients_text), '') AS label_text,
           regexp_replace(label_text, '[^a-z,\t-\r ]', '', 'g') AS filtered,
           len([1 FOR present IN [brands <> '', main_category <> '', ingredients_text <> '', nutriscore_grade <> '',
                                  energy_100g IS NOT NULL, proteins_100g IS NOT NULL] IF present]) AS details,
           coalesce(product_name <> '', false) AND details > 0 AS usable,
           (25 + 12.5 * details)::DOUBLE AS completeness
    FROM finite_products
)
