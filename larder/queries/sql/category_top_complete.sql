WITH $search_pairs
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY completeness DESC, code)::INT AS rank,
       code, main_category, completeness
FROM pairs WHERE usable AND contains(lower(main_category), lower(category))
QUALIFY rank <= coalesce(max_results, 10)
