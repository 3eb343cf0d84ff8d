weights AS (
    SELECT id AS code, term, n * (idf + 1) / sqrt(sum((n * (idf + 1)) ^ 2) OVER (PARTITION BY id)) AS weight
    FROM counts JOIN vocabulary USING (term)
)
