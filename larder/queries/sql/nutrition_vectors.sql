WITH $catalog,
$nutrition_vectors
SELECT code, count(*) FILTER (amount IS NULL)::INT AS imputed_count,
       max(unit) FILTER (name = 'energy_100g') AS unit_energy,
       max(unit) FILTER (name = 'proteins_100g') AS unit_proteins,
       max(unit) FILTER (name = 'carbohydrates_100g') AS unit_carbohydrates,
       max(unit) FILTER (name = 'fat_100g') AS unit_fat, max(unit) FILTER (name = 'fiber_100g') AS unit_fiber,
       max(unit) FILTER (name = 'sugars_100g') AS unit_sugars, max(unit) FILTER (name = 'salt_100g') AS unit_salt
FROM units GROUP BY code
