WITH $nearest_by_ingredients
SELECT seed_code, row_number() OVER (PARTITION BY seed_code ORDER BY place)::INT AS rank,
       code, nutriscore_grade, similarity
FROM nearest WHERE place <= 10 AND letter <> seed_letter
QUALIFY rank <= 5
