WITH $catalog,
ranked AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, main_category)::INT AS rank, main_category,
           count(*) AS product_count
    FROM catalog WHERE usable AND main_category IS NOT NULL GROUP BY main_category
)
SELECT *, CASE WHEN rank <= 6 THEN 100 * product_count / (SELECT sum(product_count) FROM ranked WHERE rank <= 6) END
              AS top_six_percentage
FROM ranked WHERE rank <= 10
