$catalog,
$search_tokens,
texts AS (
    SELECT id, tokens || [tokens[i] || ' ' || tokens[i + 1] FOR i IN range(1, len(tokens))] AS tokens FROM search_tokens
),
$term_counts,
vocabulary AS (SELECT * FROM terms ORDER BY occurrences DESC, term LIMIT 5000),
$unit_weights,
amounts AS (
    SELECT code, name, coalesce(amount, 0) AS x
    FROM catalog UNPIVOT INCLUDE NULLS (
        amount FOR name IN (energy_100g, fat_100g, carbohydrates_100g, proteins_100g, salt_100g, nutriscore_score))
),
features AS (
    SELECT * FROM (
        SELECT code, 'term:' || term AS feature, weight FROM weights
        UNION ALL
        SELECT code, 'z:' || name, coalesce((x - avg(x) OVER w) / nullif(stddev_pop(x) OVER w, 0), 0)
        FROM amounts WINDOW w AS (PARTITION BY name)
    ) WHERE (SELECT count(*) FROM products) >= 100
)
