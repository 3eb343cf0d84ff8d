WITH $extracted,
delivered AS (
    SELECT CASE WHEN regexp_full_match(last_modified_t, $decimal) AND isfinite(try_cast(last_modified_t AS DOUBLE))
                THEN try_cast(last_modified_t AS DOUBLE) END AS envelope,
           $product_fields
    FROM extracted
),
$cleaned
SELECT code, product_name, brands, main_category, nutriscore_grade, energy_100g,
       count(*) OVER (PARTITION BY code) AS source_rows
FROM cleaned WHERE code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY code ORDER BY envelope DESC, product_name, brands, main_category, nutriscore_grade, energy_100g) = 1
