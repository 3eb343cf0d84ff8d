$serving_model,
$seeds,
$nearest,
$by_category,
$by_nutrition,
by_content AS (
    SELECT seed_code, place AS rank, code, similarity FROM nearest WHERE (SELECT count(*) FROM products) >= 100
    UNION ALL
    SELECT *, NULL FROM by_category WHERE (SELECT count(*) FROM products) < 100
),
lists (strategy, seed_code, place, code) AS (
    SELECT 'similarity', seed_code, rank, code FROM by_content
    UNION ALL SELECT 'category', * FROM by_category
    UNION ALL SELECT 'nutritional', * FROM by_nutrition
)
