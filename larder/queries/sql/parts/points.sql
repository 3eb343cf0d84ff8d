-- Scores the nutrients of `amounts`.
scored AS (
    SELECT *,
           len([1 FOR t IN range(335, 3351, 335) IF energy > t])
           + len([1 FOR t IN [4.5, 9, 13.5, 18, 22.5, 27, 31, 36, 40, 45] IF sugars > t])
           + len([1 FOR t IN range(1, 11) IF saturated_fat > t])
           + len([1 FOR t IN range(90, 901, 90) IF salt * 400 > t]) AS negative,
           CASE WHEN fruits_vegetables > 80 THEN 5 WHEN fruits_vegetables > 60 THEN 2
                WHEN fruits_vegetables > 40 THEN 1 ELSE 0 END AS fruit,
           negative - fruit - len([1 FOR t IN [0.9, 1.9, 2.8, 3.7, 4.7] IF fiber > t])
           - if(negative >= 11 AND fruit < 5, 0, len([1 FOR t IN [1.6, 3.2, 4.8, 6.4, 8] IF proteins > t])) AS raw,
           CASE WHEN raw <= -1 THEN 'a' WHEN raw <= 2 THEN 'b' WHEN raw <= 10 THEN 'c' WHEN raw <= 18 THEN 'd'
                ELSE 'e' END AS grade
    FROM amounts
)
