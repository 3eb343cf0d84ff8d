filled AS (
    SELECT code, name, amount, coalesce(amount, quantile_disc(amount, 0.5) OVER (PARTITION BY name), 0) AS x
    FROM catalog UNPIVOT INCLUDE NULLS (
        amount FOR name IN (energy_100g, proteins_100g, carbohydrates_100g, fat_100g, fiber_100g, sugars_100g,
               salt_100g))
    WHERE usable
),
units AS (
    SELECT code, name, amount, coalesce(x / nullif(sqrt(sum(x * x) OVER (PARTITION BY code)), 0), 0) AS unit FROM filled
)
