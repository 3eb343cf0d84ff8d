$term_counts,
vocabulary AS (SELECT * FROM terms WHERE df >= 5 ORDER BY occurrences DESC, term LIMIT 5000),
weights AS (SELECT id, term, n * idf AS weight FROM counts JOIN vocabulary USING (term))
