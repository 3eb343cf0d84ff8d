SELECT coalesce(nullif(lower(nutriscore_grade), ''), 'unknown') AS grade, count(*) AS product_count,
       (20000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) / 100 AS percentage
FROM products GROUP BY grade
