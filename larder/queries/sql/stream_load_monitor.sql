WITH $messages
SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_date, count(*) AS messages, count(*) - count(m.code) AS keyless,
       count(p.code) AS already_stored, count(m.code) - count(p.code) AS not_stored,
       count(*) FILTER (energy_text NOT IN ('', 'nan') AND m.energy_100g IS NULL) AS bad_energy
FROM messages m LEFT JOIN products p ON p.code = m.code
WHERE sent_at IS NOT NULL
GROUP BY ALL
