WITH $picked
SELECT basket_id, count(*) AS product_count,
       avg(energy_100g) AS avg_energy, min(energy_100g) AS min_energy, max(energy_100g) AS max_energy,
       avg(fat_100g) AS avg_fat, min(fat_100g) AS min_fat, max(fat_100g) AS max_fat,
       avg(carbohydrates_100g) AS avg_carbohydrates, min(carbohydrates_100g) AS min_carbohydrates,
       max(carbohydrates_100g) AS max_carbohydrates,
       avg(proteins_100g) AS avg_proteins, min(proteins_100g) AS min_proteins, max(proteins_100g) AS max_proteins,
       avg(salt_100g) AS avg_salt, min(salt_100g) AS min_salt, max(salt_100g) AS max_salt
FROM entries JOIN catalog USING (code) WHERE entry_count >= 2 GROUP BY basket_id
