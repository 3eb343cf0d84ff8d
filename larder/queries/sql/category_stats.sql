WITH $catalog
SELECT row_number() OVER (ORDER BY count(*) DESC, main_category NULLS LAST)::INT AS rank, main_category,
       count(*) AS product_count, avg(nutriscore_score) AS avg_nutriscore
FROM catalog GROUP BY main_category
QUALIFY rank <= 20
