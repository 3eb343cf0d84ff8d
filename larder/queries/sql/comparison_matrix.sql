WITH $picked,
lined_up AS (
    SELECT basket_id, nutrient, list(code ORDER BY place) AS codes, list(amount ORDER BY place) AS amounts
    FROM picked_amounts GROUP BY ALL HAVING count(*) >= 2
)
SELECT basket_id, nutrient, codes[1] AS code_1, amounts[1] AS amount_1, codes[2] AS code_2, amounts[2] AS amount_2,
       codes[3] AS code_3, amounts[3] AS amount_3, codes[4] AS code_4, amounts[4] AS amount_4
FROM lined_up
