$catalog,
searches AS (
    SELECT $form_fields,
           nullif(lower(trim(query_text, $white_space)), '') AS phrase,
           nullif(trim(COLUMNS(['category', 'brand', 'grade']), $white_space), ''),
           CASE WHEN regexp_full_match(COLUMNS('^m.._(energy|proteins|sugars|fat|salt)'), $decimal)
                 AND isfinite(try_cast(COLUMNS('^m.._(energy|proteins|sugars|fat|salt)') AS DOUBLE))
                THEN try_cast(COLUMNS('^m.._(energy|proteins|sugars|fat|salt)') AS DOUBLE) END
    FROM search_requests
),
pairs AS (SELECT *, $pair_tests FROM searches, catalog)
