WITH $search_pairs
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY code)::INT AS rank,
       code, product_name, nutriscore_grade
FROM pairs
WHERE (phrase IS NULL OR contains(lower(product_name), phrase) OR contains(lower(categories), phrase)
       OR contains(label_text, phrase))
  AND (category IS NULL OR contains(lower(categories), lower(category)))
  AND in_country AND packaging_ok AND allergens_ok AND grades_ok AND grade_no <= worst_grade_no
QUALIFY rank <= coalesce(max_results, 20)
