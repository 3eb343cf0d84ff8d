WITH $catalog,
amounts AS (
    SELECT if(grade_no <= 5, letter, 'unknown') AS declared_grade, coalesce(COLUMNS('(.*)_100g'), 0) AS '\1',
           0 AS fruits_vegetables
    FROM catalog
),
$points
SELECT declared_grade, grade AS computed_grade, count(*) AS product_count, avg(raw) AS mean_points,
       count(*) / sum(count(*)) OVER (PARTITION BY declared_grade) AS share
FROM scored GROUP BY declared_grade, grade
