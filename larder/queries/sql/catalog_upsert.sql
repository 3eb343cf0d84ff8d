WITH $messages,
$catalog,
winners AS (
    SELECT *, min(sent_at) OVER (PARTITION BY code) AS first_sent_at
    FROM messages WHERE code IS NOT NULL AND sent_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY sent_at DESC, feed_id DESC) = 1
),
changes AS (
    SELECT w.code, if(c.code IS NULL, 'inserted', 'updated') AS outcome, w.product_name, w.brands, w.main_category,
           w.nutriscore_grade, w.energy_100g, coalesce(c.created_at, first_sent_at) AS created_at, sent_at AS updated_at
    FROM winners w LEFT JOIN catalog c ON c.code = w.code
    WHERE c.code IS NULL OR sent_at > c.updated_at
)
SELECT * FROM changes
UNION ALL
SELECT code, 'kept', product_name, brands, main_category, nutriscore_grade, energy_100g, created_at, updated_at
FROM catalog ANTI JOIN changes USING (code)
