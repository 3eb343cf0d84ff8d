-- Cleans the product fields of `delivered`; its other columns travel in `envelope`.
trimmed AS (
    SELECT envelope, nullif(nullif(regexp_replace(trim(code, $white_space), '\.0\z', ''), ''), 'nan') AS code,
           nullif(nullif(trim(COLUMNS(* EXCLUDE (envelope, code)), $white_space), ''), 'nan')
    FROM delivered
),
cleaned AS (
    SELECT COLUMNS(lambda name: NOT regexp_matches(name, '_100g|_score|_tags')),
           CASE WHEN regexp_full_match(COLUMNS('_100g|_score'), $decimal)
                 AND isfinite(try_cast(COLUMNS('_100g|_score') AS DOUBLE))
                THEN try_cast(COLUMNS('_100g|_score') AS DOUBLE) END,
           regexp_extract_all(COLUMNS('_tags'), '[^,\t-\r ]([^,]*[^,\t-\r ])?')
    FROM trimmed
)
