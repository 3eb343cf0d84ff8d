delivered AS (
    SELECT DISTINCT {feed_id: feed_id, sent_at: sent_at, energy_text: trim(energy_100g, $white_space)} AS envelope,
           $product_fields
    FROM product_feed
),
$cleaned,
messages AS (SELECT unnest(envelope), * EXCLUDE (envelope) FROM cleaned),
arrivals AS (
    SELECT * FROM messages ANTI JOIN products USING (code)
    WHERE code IS NOT NULL
    QUALIFY feed_id = min(feed_id) OVER (PARTITION BY code)
)
