WITH $search_pairs,
scored AS (
    SELECT *, $sustainability, nullif(replace(country, 'en:', ''), '') AS origin,
           own_points + if(origin IS NOT NULL, 15, if(is_local, 10, 0))
           + CASE WHEN preference IS NULL AND regexp_matches(story, 'glass|cardboard|paper') THEN 5
                  WHEN preference = 'minimal' AND regexp_matches(story, 'bulk|loose|minimal') THEN 10
                  WHEN preference = 'recyclable' AND regexp_matches(story, 'recyclable|cardboard|glass') THEN 10
                  WHEN preference = 'biodegradable' AND regexp_matches(story, 'biodegradable|compostable') THEN 10
                  ELSE 0 END AS points,
           (points + if(grade_no = 1 AND points > 50, 5, 0))::INT AS sustainability_score
    FROM pairs
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY sustainability_score DESC, code)::INT AS rank,
       code, sustainability_score
FROM scored
WHERE is_sustainable AND (category IS NULL OR contains(lower(categories), lower(category)))
  AND (origin IS NULL OR len([1 FOR tag IN markets IF contains(tag, origin)]) > 0)
  AND grade_no <= if(min_grade_text IN ('A', 'B', 'C', 'D'), worst_grade_no, 6)
QUALIFY rank <= coalesce(max_results, 50)
