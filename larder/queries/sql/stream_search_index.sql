WITH merged AS (
    WITH $messages,
    winners AS (
        SELECT * FROM messages WHERE code IS NOT NULL AND sent_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY code ORDER BY sent_at DESC, feed_id DESC) = 1
    ),
    changes AS (SELECT w.* FROM winners w LEFT JOIN products p USING (code) WHERE coalesce(sent_at > updated_at, true))
    SELECT * FROM products ANTI JOIN changes USING (code)
    UNION ALL BY NAME
    SELECT * FROM changes
),
products AS (SELECT * FROM merged),
$search_pairs,
$relevance,
$relevant_products
SELECT * FROM relevant_products
