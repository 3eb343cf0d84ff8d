WITH $catalog,
derived AS (
    SELECT code, len(string_split(ingredients_text, ','))::INT AS ingredient_count,
           len(string_split(main_category, ','))::INT AS category_count,
           if(energy_100g > 0, 9 * fat_100g / energy_100g, 0) AS fat_energy_ratio,
           if(energy_100g > 0, 4 * carbohydrates_100g / energy_100g, 0) AS carb_energy_ratio,
           (6 - grade_no)::INT AS health_score,
           (energy_100g >= 100)::INT + (energy_100g >= 300)::INT + (energy_100g >= 500)::INT AS energy_category,
           nutriscore_score AS z_nutriscore_score, energy_100g AS z_energy, fat_100g AS z_fat,
           saturated_fat_100g AS z_saturated_fat, carbohydrates_100g AS z_carbohydrates, sugars_100g AS z_sugars,
           proteins_100g AS z_proteins, salt_100g AS z_salt, ingredient_count AS z_ingredient_count,
           contains(filtered, 'gluten')::INT AS z_contains_gluten
    FROM catalog
),
filled AS (SELECT COLUMNS('^[^z]'), coalesce(COLUMNS('^z_'), quantile_disc(COLUMNS('^z_'), 0.5) OVER ()) FROM derived)
SELECT COLUMNS('^[^z]'),
       coalesce((COLUMNS('^z_') - avg(COLUMNS('^z_')) OVER ()) / nullif(stddev_samp(COLUMNS('^z_')) OVER (), 0), 0)
FROM filled
