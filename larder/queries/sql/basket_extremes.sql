WITH $picked
SELECT basket_id, first(code ORDER BY energy, code) AS lowest_energy_code, min(energy) AS lowest_energy,
       first(code ORDER BY energy DESC, code) AS highest_energy_code, max(energy) AS highest_energy,
       first(code ORDER BY protein DESC, code) AS highest_protein_code, max(protein) AS highest_protein
FROM (SELECT basket_id, code, coalesce(energy_100g, 0) AS energy, coalesce(proteins_100g, 0) AS protein FROM picked)
GROUP BY basket_id HAVING count(*) >= 2
