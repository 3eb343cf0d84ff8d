WITH $catalog,
largest AS (SELECT main_category, count(*) AS n FROM catalog GROUP BY ALL ORDER BY n DESC, main_category LIMIT 20)
SELECT count(*) AS total_products, count(DISTINCT nullif(main_category, '')) AS categories_count, $nutrient_means,
       (SELECT coalesce(list(main_category ORDER BY n DESC, main_category), []) FROM largest) AS top_categories,
       (SELECT coalesce(list(n ORDER BY n DESC), []) FROM largest) AS top_category_counts
FROM catalog
