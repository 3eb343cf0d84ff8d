WITH $search_pairs,
$relevance,
filled_in AS (
    SELECT request_id FROM search_requests
    WHERE regexp_matches(concat(query_text, country, category, brand, grade, max_energy, min_proteins, max_sugars,
                                max_fat, max_salt), $word)
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, code)::INT AS rank,
       code, score
FROM pairs SEMI JOIN filled_in USING (request_id) LEFT JOIN relevance USING (request_id, code)
WHERE (phrase IS NULL OR score IS NOT NULL) AND in_country AND (grade IS NULL OR letter = lower(grade))
  AND (category IS NULL OR contains(lower(main_category), lower(category)))
  AND (brand IS NULL OR contains(lower(brands), lower(brand)))
  AND (max_energy IS NULL OR energy_100g <= max_energy) AND (min_proteins IS NULL OR proteins_100g >= min_proteins)
  AND (max_sugars IS NULL OR sugars_100g <= max_sugars) AND (max_fat IS NULL OR fat_100g <= max_fat)
  AND (max_salt IS NULL OR salt_100g <= max_salt)
QUALIFY rank <= coalesce(max_results, 20)
