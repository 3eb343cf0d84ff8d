$recipe_pairs,
suitable AS (
    SELECT *, 0.7 * match_score + 0.06 * (6 - grade_no) AS relevance_score
    FROM pairs
    WHERE country IS NOT NULL AND (in_country OR contains(lower(countries), country))
      AND match_score > 0 AND packaging_ok AND allergens_ok AND grades_ok AND diets_ok
),
answers AS (
    SELECT request_id,
           row_number() OVER (PARTITION BY request_id
                              ORDER BY round(relevance_score, 9) DESC, grade_no, product_name NULLS FIRST, code)::INT
                                  AS rank,
           code, product_name, brands, nutriscore_grade, match_score, relevance_score
    FROM suitable
    QUALIFY rank <= coalesce(max_results, 15)
)
