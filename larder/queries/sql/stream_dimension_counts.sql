WITH $messages,
everything AS (
    SELECT main_category AS category, brands AS brand, false AS is_new FROM products
    UNION ALL SELECT main_category, brands, true FROM arrivals
)
SELECT dimension, name, count(*) AS product_count, count(*) FILTER (is_new) AS new_products
FROM everything UNPIVOT (name FOR dimension IN (category, brand))
WHERE trim(name, $white_space) <> ''
GROUP BY ALL
