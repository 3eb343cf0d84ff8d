WITH $catalog
SELECT (SELECT count(*) FROM products) AS total_products, count(*) AS usable_products,
       count(DISTINCT [main_category]) AS categories, avg(completeness) AS mean_completeness,
       median(completeness) AS median_completeness, min(completeness) AS min_completeness,
       max(completeness) AS max_completeness
FROM catalog WHERE usable
