WITH $catalog,
listed AS (
    SELECT *, count(nullif(main_category, '')) OVER (PARTITION BY country_tag, main_category) AS category_size
    FROM (SELECT *, unnest(list_distinct(markets)) AS country_tag FROM catalog) WHERE country_tag <> ''
)
SELECT country_tag, count(*) AS product_count, count(DISTINCT nullif(brands, '')) AS brand_count,
       count(*) FILTER (grade_no <= 2) / count(*) AS good_grade_share, median(sugars_100g) AS median_sugars,
       count(*) FILTER (regexp_matches(lower(packaging), 'recycled|recyclable|cardboard|paper|glass')) / count(*)
           AS eco_packaging_share,
       first(main_category ORDER BY category_size DESC, main_category) FILTER (category_size > 0) AS top_category
FROM listed GROUP BY country_tag
