WITH $search_pairs
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY code)::INT AS rank,
       code, main_category, nutriscore_grade
FROM pairs WHERE contains(lower(main_category), lower(category)) AND (grade IS NULL OR letter = lower(grade))
QUALIFY rank <= coalesce(max_results, 20)
