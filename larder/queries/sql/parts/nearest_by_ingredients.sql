$catalog,
$seeds,
$ingredient_model,
features AS (SELECT id AS code, term AS feature, weight FROM weights),
$nearest
