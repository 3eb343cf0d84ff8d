WITH $nearest_by_ingredients,
judged AS (
    SELECT *, ['a', 'b', 'c', 'd', 'e', 'unknown'] AS scale,
           coalesce(list_position(scale, coalesce(nullif(letter, ''), 'unknown'))
                    < list_position(scale, coalesce(nullif(seed_letter, ''), 'unknown')), false) AS is_healthier
    FROM nearest WHERE place <= 15
),
chosen AS (
    SELECT * FROM judged WHERE is_healthier AND similarity > 0.2
    QUALIFY row_number() OVER (PARTITION BY seed_code ORDER BY place) <= 5
),
others AS (
    SELECT *, 5 - coalesce(taken, 0) AS open_places
    FROM judged ANTI JOIN chosen USING (seed_code, code)
    LEFT JOIN (SELECT seed_code, count(*) AS taken FROM chosen GROUP BY seed_code) USING (seed_code)
),
listed AS (
    SELECT 1 AS turn, * FROM chosen
    UNION ALL BY NAME
    SELECT 2 AS turn, * FROM others WHERE place <= 2 * open_places AND letter <> seed_letter
    QUALIFY row_number() OVER (PARTITION BY seed_code ORDER BY place) <= open_places
)
SELECT seed_code, row_number() OVER (PARTITION BY seed_code ORDER BY turn, place)::INT AS rank,
       code, similarity, is_healthier
FROM listed
