WITH $catalog,
texts AS (
    SELECT code AS id,
           regexp_extract_all(lower(concat_ws(' ', product_name, main_category, ingredients_text)), $word_run) AS tokens
    FROM catalog WHERE usable
),
$term_counts,
vocabulary AS (SELECT * FROM terms WHERE df BETWEEN 3 AND 0.8 * total ORDER BY occurrences DESC, term LIMIT 5000),
$unit_weights
SELECT code, term, weight, coalesce(product_name, '') AS product_name, coalesce(main_category, '') AS main_category
FROM weights JOIN catalog USING (code)
