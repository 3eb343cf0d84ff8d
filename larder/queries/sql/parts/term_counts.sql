-- Counts the `tokens` of `texts`, by text `id` and in all.
counts AS (
    SELECT id, term, count(*) AS n
    FROM (SELECT id, unnest(tokens) AS term FROM texts) ANTI JOIN stop_words ON term = word
    GROUP BY ALL
),
terms AS (
    SELECT term, sum(n)::BIGINT AS occurrences, count(*) AS df, (SELECT count(*) FROM texts) AS total,
           ln(((SELECT count(*) FROM texts) + 1) / (count(*) + 1)) AS idf
    FROM counts GROUP BY term
)
