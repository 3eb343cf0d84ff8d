WITH $search_pairs
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY grade_no, code)::INT AS rank,
       code, product_name, nutriscore_grade
FROM pairs WHERE contains(lower(categories), lower(category)) AND grade_no <= worst_grade_no
QUALIFY rank <= coalesce(max_results, 5)
