WITH $recipe_pairs,
$keywords,
scored AS (
    SELECT *, len([1 FOR w IN wanted IF contains(label_text, w)])::INT AS matched
    FROM pairs JOIN (SELECT request_id, list(keyword) AS wanted FROM keywords GROUP BY ALL) USING (request_id)
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY matched DESC, grade_no, code)::INT AS rank,
       code, matched, matched / len(wanted) AS match_score
FROM scored WHERE matched > 0 AND in_country AND allergens_ok
QUALIFY rank <= coalesce(max_results, 10)
