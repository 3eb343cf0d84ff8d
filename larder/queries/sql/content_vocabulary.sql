WITH $content_model
SELECT term, row_number() OVER (ORDER BY occurrences DESC, term)::INT - 1 AS term_index, occurrences, df, idf
FROM vocabulary
