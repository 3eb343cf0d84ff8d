WITH $search_pairs,
scored AS (
    SELECT *, if(contains(lower(product_name), phrase), 10, 0) + if(contains(lower(brands), phrase), 5, 0)
              + if(contains(lower(categories), phrase), 3, 0) + if(contains(label_text, phrase), 1, 0) AS score
    FROM pairs
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, grade_no, code)::INT AS rank,
       code, product_name, score
FROM scored WHERE score > 0
QUALIFY rank <= coalesce(max_results, 10)
