WITH RECURSIVE $catalog,
climbers AS (SELECT * FROM catalog WHERE grade_no <= 5 AND main_category <> '' AND energy_100g IS NOT NULL),
steps AS (
    SELECT p.code, p.letter, first(q.code ORDER BY abs(q.energy_100g - p.energy_100g), q.code) AS next_code
    FROM climbers p LEFT JOIN climbers q ON q.main_category = p.main_category AND q.grade_no < p.grade_no
    GROUP BY p.code, p.letter
),
walks AS (
    SELECT code, next_code, code AS final_code, letter AS final_grade, 0 AS hops FROM steps WHERE next_code IS NULL
    UNION ALL
    SELECT s.code, s.next_code, final_code, final_grade, hops + 1 FROM steps s JOIN walks w ON w.code = s.next_code
)
SELECT * FROM walks
