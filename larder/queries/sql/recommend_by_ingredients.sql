WITH $recipe_pairs
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY match_score DESC, grade_no, code)::INT AS rank,
       code, nutriscore_grade, match_score
FROM pairs WHERE (match_score > 0 OR len(ingredients) = 0) AND allergens_ok AND diets_ok
QUALIFY rank <= coalesce(max_results, 10)
