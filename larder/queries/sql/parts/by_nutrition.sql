by_nutrition AS (
    SELECT s.code AS seed_code, row_number() OVER (PARTITION BY s.code ORDER BY p.code)::INT AS rank, p.code
    FROM (SELECT code, [energy_100g, fat_100g, carbohydrates_100g, proteins_100g] AS v FROM seeds) s,
         (SELECT code, [energy_100g, fat_100g, carbohydrates_100g, proteins_100g] AS x FROM catalog) p
    WHERE p.code <> s.code
      AND len([1 FOR i IN [1, 2, 3, 4]
               IF v[i] > 0 AND (x[i] BETWEEN v[i] - v[i] * 0.2 AND v[i] + v[i] * 0.2) IS NOT TRUE]) = 0
)
