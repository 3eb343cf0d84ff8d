WITH lookups AS (SELECT DISTINCT lookup_id, product_ref FROM product_lookups),
matches (lookup_id, rule_no, rule, code) AS (
    SELECT lookup_id, 1, 'code', code FROM lookups JOIN products ON product_ref = code
    UNION ALL
    SELECT lookup_id, 2, 'number', code
    FROM lookups JOIN products ON ltrim(regexp_extract(product_ref, '[0-9]+'), '0') = ltrim(code, '0')
    WHERE regexp_full_match(trim(product_ref, $white_space), '[0-9]+(\.0*)?') AND regexp_full_match(code, '[0-9]+')
    UNION ALL SELECT lookup_id, 3, 'object_id', code FROM lookups JOIN products ON product_ref = object_id
    UNION ALL SELECT lookup_id, 4, 'alias', code FROM lookups JOIN products ON product_ref = barcode
    UNION ALL SELECT lookup_id, 4, 'alias', code FROM lookups JOIN products ON product_ref = legacy_id
)
SELECT lookup_id, product_ref, coalesce(rule, 'none') AS matched_by, code
FROM lookups LEFT JOIN matches USING (lookup_id)
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY rule_no, code) = 1
