WITH $catalog
SELECT count(*) AS product_count, count(*) FILTER (ingredients_text <> '') AS with_ingredients,
       100 * count(*) FILTER (regexp_matches(label_text, '[a-z]')) / nullif(with_ingredients, 0) AS cleaned_percentage,
       avg(score) AS healthy_mean, stddev_samp(score) AS healthy_stddev,
       count(*) FILTER (score >= 7) AS healthy_products
FROM (SELECT *, $healthy_score AS score FROM catalog)
