$search_tokens,
texts AS (SELECT * FROM search_tokens),
$term_counts,
relevance AS (
    SELECT request_id, id AS code,
           sum(ln(1 + (total - df + 0.5) / (df + 0.5)) * 2.2 * n
               / (n + 1.2 * (0.25 + 0.75 * len(tokens) / (SELECT avg(len(tokens)) FROM texts)))) AS score
    FROM (SELECT DISTINCT request_id, unnest(regexp_extract_all(lower(query_text), $word_run)) AS term
    FROM search_requests)
    JOIN counts USING (term) JOIN terms USING (term) JOIN texts USING (id)
    GROUP BY request_id, id
)
