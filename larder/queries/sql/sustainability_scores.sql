WITH $catalog,
scored AS (
    SELECT *, $sustainability,
           own_points + if(is_local, 10, 0) + if(regexp_matches(story, 'glass|cardboard|paper'), 5, 0) AS points
    FROM catalog
)
SELECT code, (points + if(grade_no = 1 AND points > 50, 5, 0))::INT AS sustainability_score,
       coalesce(nullif(upper(nutriscore_grade), ''), 'Unknown') AS eco_score, is_organic, is_local, is_sustainable
FROM scored
