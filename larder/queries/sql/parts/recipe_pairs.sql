$catalog,
$screened,
$recipes,
pairs AS (
    SELECT *, $pair_tests,
           (vegan OR NOT diets && ['vegan']) AND (vegetarian OR NOT diets && ['vegetarian'])
           AND (gluten_free OR NOT diets && ['gluten-free', 'gluten_free'])
           AND (dairy_free OR NOT diets && ['dairy-free', 'dairy_free']) AS diets_ok,
           len([1 FOR x IN ingredients IF contains(label_text, x)]) / greatest(len(ingredients), 1) AS match_score
    FROM recipes, screened
)
