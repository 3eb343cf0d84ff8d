WITH $recipe_pairs,
scored AS (
    SELECT *,
           coalesce(list_avg([if(contains(lower(product_name), w) OR contains(lower(main_category), w), 1, 0)
                              FOR w IN regexp_extract_all(description, $word)]), 0) AS description_score,
           3 * match_score + 2 * description_score + [1.5, 1.1, 0.5, 0, 0, 0][grade_no] AS relevance_score
    FROM pairs
    WHERE country IS NOT NULL AND in_country AND packaging_ok AND allergens_ok AND grades_ok AND diets_ok
      AND grade_no <= worst_grade_no
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY round(relevance_score, 9) DESC, grade_no, code)::INT AS rank,
       code, match_score, description_score, relevance_score
FROM scored
QUALIFY rank <= coalesce(max_results, 15)
