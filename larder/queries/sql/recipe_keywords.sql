WITH $keywords
SELECT * FROM keywords
