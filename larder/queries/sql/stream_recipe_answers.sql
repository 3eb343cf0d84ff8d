WITH $recipe_answers
SELECT request_id, rank, code, match_score, relevance_score FROM answers
