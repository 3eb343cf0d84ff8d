WITH $recipe_pairs,
lines AS (SELECT DISTINCT request_id, unnest(ingredients) AS ingredient FROM recipes),
offers AS (
    SELECT * FROM pairs JOIN lines USING (request_id)
    WHERE contains(label_text, ingredient) AND in_country AND allergens_ok
)
SELECT request_id, ingredient, count(code) AS candidates, first(code ORDER BY grade_no, code) AS code,
       first(nutriscore_grade ORDER BY grade_no, code) AS nutriscore_grade
FROM lines LEFT JOIN offers USING (request_id, ingredient)
GROUP BY request_id, ingredient
