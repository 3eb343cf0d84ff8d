WITH $strategy_lists,
requests AS (
    SELECT request_id, product_code AS seed_code, coalesce(max_results, 5) AS n,
           CASE WHEN strategy IS NULL THEN 'similarity'
                WHEN strategy IN ('similarity', 'category', 'nutritional') THEN strategy ELSE 'hybrid' END
                    AS strategy_used
    FROM recommend_requests
),
listed AS (
    SELECT * FROM requests JOIN lists USING (seed_code)
    WHERE if(strategy_used = 'hybrid', strategy <> 'nutritional' AND place <= n // 2,
             strategy = strategy_used AND place <= n)
    QUALIFY row_number() OVER (PARTITION BY request_id, code ORDER BY strategy DESC) = 1
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY strategy DESC, place)::INT AS rank,
       strategy_used, code, coalesce(product_name, 'N/A') AS product_name
FROM listed JOIN products USING (code)
