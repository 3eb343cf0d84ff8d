split_records AS (
    SELECT record_id, file_name,
           regexp_full_match(',' || raw_record, '(,("([^"]|"")*"|[^",\n]*))+(\r?\n)?') AS is_quoted_well,
           [CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || raw_record, ',("([^"]|"")*"|[^",\n]*)', 1)] AS f
    FROM load_records
),
delivered (envelope, $product_fields) AS (
    SELECT {record_id: record_id, file_name: file_name, sound: is_quoted_well AND len(f) <= 22},
           f[1], f[2], f[3], f[4], f[5], f[6], f[7], f[8], f[9], f[10], f[11],
           f[12], f[13], f[14], f[15], f[16], f[17], f[18], f[19], f[20], f[21], f[22]
    FROM split_records
),
$cleaned,
records AS (
    SELECT unnest(envelope), * EXCLUDE (envelope),
           CASE WHEN NOT envelope.sound THEN 'malformed'
                WHEN code = 'code' THEN 'header'
                WHEN code IS NULL THEN 'keyless'
                WHEN code IN (SELECT code FROM products) THEN 'skipped'
                WHEN envelope.record_id > min(envelope.record_id) OVER (PARTITION BY code, envelope.sound) THEN 'failed'
                ELSE 'inserted' END AS status
    FROM cleaned
)
