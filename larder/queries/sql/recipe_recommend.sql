WITH $recipe_answers
SELECT * FROM answers
