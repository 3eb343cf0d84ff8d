WITH amounts AS (
    SELECT code, coalesce(try_cast(regexp_replace(COLUMNS('(.*)_100g'), '[^0-9.]', '', 'g') AS DOUBLE), 0) AS '\1'
    FROM product_dump
),
$points
SELECT code, negative::INT AS negative_points, raw::INT AS raw_points, greatest(raw, 0)::INT AS points, grade
FROM scored
