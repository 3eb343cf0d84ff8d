WITH $catalog,
$seeds,
$by_nutrition
SELECT * FROM by_nutrition WHERE rank <= 10
