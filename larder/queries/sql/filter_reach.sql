WITH $catalog,
$screened,
choices (filter_name, choice) AS (
    SELECT 'country', unnest(['morocco', 'egypt', 'spain', 'france', 'united-states'])
    UNION ALL SELECT 'grade', unnest(['a', 'b', 'c', 'd', 'e'])
    UNION ALL SELECT 'min_grade', unnest(['a', 'b', 'c', 'd', 'e'])
    UNION ALL SELECT 'diet', unnest(['vegan', 'vegetarian', 'gluten_free', 'dairy_free'])
    UNION ALL SELECT 'exclude_allergen', unnest(['gluten', 'milk', 'eggs', 'nuts', 'peanuts', 'sesame', 'soy', 'fish',
                                                 'crustaceans', 'molluscs', 'celery', 'mustard', 'lupin', 'sulphites'])
    UNION ALL SELECT 'packaging', unnest(['recycled', 'recyclable', 'cardboard', 'paper', 'glass'])
)
SELECT filter_name, choice, count(code) AS passing, count(code) / nullif((SELECT count(*) FROM products), 0) AS share
FROM choices LEFT JOIN screened ON CASE filter_name
    WHEN 'country' THEN len([1 FOR tag IN markets IF contains(tag, choice)]) > 0
    WHEN 'grade' THEN letter = choice
    WHEN 'min_grade' THEN grade_no <= 5 AND letter <= choice
    WHEN 'diet' THEN CASE choice WHEN 'vegan' THEN vegan WHEN 'vegetarian' THEN vegetarian
                                 WHEN 'gluten_free' THEN gluten_free ELSE dairy_free END
    WHEN 'exclude_allergen' THEN contains(lower(allergens), choice) IS NOT TRUE
    ELSE contains(lower(packaging), choice) END
GROUP BY filter_name, choice
