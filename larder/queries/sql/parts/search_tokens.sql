search_tokens AS (
    SELECT code AS id,
           [token FOR token
            IN regexp_extract_all(lower(concat_ws(' ', product_name, ingredients_text, categories, brands)), $word_run)
            IF NOT list_contains(stops, token)] AS tokens
    FROM products, (SELECT coalesce(list(word), []) AS stops FROM stop_words)
)
