WITH $records
SELECT $product_fields, TIMESTAMPTZ '2024-04-01 00:00:00+00' AS created_at, created_at AS updated_at
FROM records WHERE status = 'inserted'
