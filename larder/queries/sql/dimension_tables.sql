SELECT 'category' AS dimension, main_category AS name, count(*) AS product_count
FROM products WHERE trim(main_category, $white_space) <> '' GROUP BY ALL
UNION ALL
(SELECT 'brand', brands, count(*) FROM products WHERE trim(brands, $white_space) <> ''
 GROUP BY ALL ORDER BY count(*) DESC, brands LIMIT 1000)
