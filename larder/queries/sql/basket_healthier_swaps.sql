WITH $picked
SELECT p.basket_id, p.code, p.letter AS grade, q.code AS swap_code, q.letter AS swap_grade,
       p.sugars_100g - q.sugars_100g AS sugars_saved
FROM picked p LEFT JOIN catalog q
  ON q.main_category = nullif(p.main_category, '') AND q.grade_no < p.grade_no AND q.markets && p.markets
WHERE p.grade_no <= 5
QUALIFY row_number() OVER (PARTITION BY p.basket_id, p.code ORDER BY q.grade_no, q.nutriscore_score, q.code) = 1
