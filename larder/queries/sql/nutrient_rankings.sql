WITH $picked,
signed AS (
    SELECT * REPLACE (coalesce(amount, 0) AS amount),
           if(nutrient IN ('carbohydrates_100g', 'fiber_100g', 'proteins_100g', 'sodium_100g'), -1, 1) AS sign
    FROM picked_amounts
)
SELECT basket_id, nutrient, row_number() OVER (PARTITION BY basket_id, nutrient ORDER BY sign * amount, code)::INT
    AS rank,
       code, amount
FROM signed
