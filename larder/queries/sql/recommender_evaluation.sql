WITH $catalog,
results AS (
    SELECT *
    FROM catalog, unnest(['breakfast', 'dinner', 'snack', 'healthy', 'organic']) AS asked (query_text)
    WHERE usable
    QUALIFY row_number() OVER (
        PARTITION BY query_text
        ORDER BY if(contains(lower(product_name), query_text), 2, 0)
            + if(contains(lower(main_category), query_text), 1.5, 0)
                 + if(contains(lower(brands), query_text), 1, 0) + 0.01 * completeness DESC, code) <= 8
),
variety AS (
    SELECT query_text, count(*) AS result_count, count(DISTINCT nullif(main_category, '')) AS categories,
           count(DISTINCT nullif(brands, '')) AS brands, count(DISTINCT nullif(nutriscore_grade, '')) AS grades
    FROM results GROUP BY query_text
)
SELECT *, categories / result_count AS diversity, avg(diversity) OVER () AS mean_diversity FROM variety
