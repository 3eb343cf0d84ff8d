WITH $search_tokens,
texts AS (SELECT * FROM search_tokens),
$term_counts
SELECT term, id AS code, n::INT AS term_count, len(tokens)::INT AS product_length, df
FROM counts JOIN terms USING (term) JOIN texts USING (id)
