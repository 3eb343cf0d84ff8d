WITH hits AS (
    SELECT len([1 FOR w IN ['recycled', 'recyclable', 'cardboard', 'paper', 'glass'] IF contains(lower(packaging), w)])
               AS eco,
           len([1 FOR w IN ['plastic', 'polystyrene', 'pvc'] IF contains(lower(packaging), w)]) AS other
    FROM products WHERE packaging <> ''
)
SELECT count(*) AS packaged_products, coalesce(sum(eco), 0)::BIGINT AS eco_hits,
       coalesce(sum(other), 0)::BIGINT AS non_eco_hits,
       count(*) FILTER (eco > 0) AS eco_products, count(*) FILTER (other > 0) AS non_eco_products,
       (20000 * eco_hits + count(*)) // greatest(2 * count(*), 1) / 100 AS eco_percentage
FROM hits
