WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS id, code, product_name, nutriscore_grade, categories_en,
           [token FOR token IN regexp_extract_all(lower(ingredients_text_en), $word) IF NOT list_contains(stops, token)]
               AS tokens
    FROM product_dump, (SELECT coalesce(list(word), []) AS stops FROM stop_words)
    WHERE product_name IS NOT NULL AND ingredients_text_en IS NOT NULL
),
$ingredient_vocabulary,
sums AS (SELECT id, count(*) AS n, sum(weight) AS total, sqrt(sum(weight * weight)) AS norm FROM weights GROUP BY id)
SELECT code, lower(product_name) AS product_name, coalesce(nutriscore_grade, 'unknown') AS nutriscore_grade,
       [trim(x, $white_space) FOR x IN string_split(lower(categories_en), ',') IF trim(x, $white_space) <> '']
           AS categories_list,
       coalesce(array_to_string(tokens, ' '), '') AS ingredients_doc,
       coalesce(n, 0)::INT AS term_count, coalesce(total, 0) AS weight_sum, coalesce(norm, 0) AS weight_norm
FROM texts LEFT JOIN sums USING (id)
