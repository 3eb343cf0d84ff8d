WITH $catalog,
seeds AS (SELECT * FROM catalog),
$by_category
SELECT * FROM by_category WHERE rank <= 10
