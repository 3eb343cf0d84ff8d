WITH from_dump AS (
    WITH $extracted,
    delivered AS (
        SELECT {modified: CASE WHEN regexp_full_match(last_modified_t, $decimal)
                                AND isfinite(try_cast(last_modified_t AS DOUBLE))
                               THEN try_cast(last_modified_t AS DOUBLE) END,
                country_list: trim(countries_tags, $white_space)} AS envelope,
               $product_fields, allergens, countries
        FROM extracted
    ),
    $cleaned
    SELECT * EXCLUDE (envelope), 'dump' AS source FROM cleaned WHERE code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY code
        ORDER BY envelope.modified DESC, product_name, brands, main_category, nutriscore_grade, energy_100g,
                 ingredients_text, allergens, countries, packaging, envelope.country_list) = 1
),
stored AS (
    WITH products AS (SELECT * FROM from_dump),
    $records
    SELECT * FROM from_dump
    UNION ALL BY NAME
    SELECT $product_fields, 'delivery' AS source FROM records WHERE status = 'inserted'
),
products AS (SELECT * REPLACE (if(source = 'dump', allergens, ingredients_text) AS allergens) FROM stored),
$recipe_answers
SELECT request_id, rank, code, source, stored.product_name, allergens, match_score, relevance_score
FROM answers JOIN stored USING (code)
