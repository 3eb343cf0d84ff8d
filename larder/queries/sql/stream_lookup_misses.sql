WITH asked AS (
    SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start, product_ref, code IS NULL AS is_miss,
           count(*) AS n
    FROM (SELECT DISTINCT * FROM product_lookups) LEFT JOIN products ON code = product_ref
    GROUP BY ALL
)
SELECT hour_start, sum(n)::BIGINT AS lookups, sum(if(is_miss, n, 0))::BIGINT AS misses, misses / lookups AS miss_rate,
       first(product_ref ORDER BY n DESC, product_ref) FILTER (is_miss AND product_ref IS NOT NULL) AS top_missing_ref
FROM asked GROUP BY hour_start
