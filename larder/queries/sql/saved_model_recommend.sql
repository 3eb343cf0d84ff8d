WITH inserted AS (WITH $records SELECT code, product_name, main_category FROM records WHERE status = 'inserted'),
grown AS (SELECT code, product_name, main_category FROM products UNION ALL SELECT * FROM inserted),
by_model AS (
    WITH $serving_model,
    $seeds,
    $nearest
    SELECT seed_code, place AS rank, code, product_name, 'model' AS source, similarity
    FROM nearest WHERE (SELECT count(*) FROM products) >= 100
),
by_category AS (
    SELECT s.code, row_number() OVER (PARTITION BY s.code ORDER BY p.code)::INT,
           p.code, p.product_name, 'category', NULL
    FROM grown s JOIN grown p ON p.main_category = s.main_category AND p.code <> s.code
    WHERE s.main_category <> '' AND s.code NOT IN (SELECT seed_code FROM by_model)
      AND s.code IN (SELECT code FROM inserted UNION SELECT product_code FROM recommend_requests)
)
SELECT * REPLACE (coalesce(product_name, 'N/A') AS product_name)
FROM (SELECT * FROM by_model UNION ALL SELECT * FROM by_category)
WHERE rank <= 10
