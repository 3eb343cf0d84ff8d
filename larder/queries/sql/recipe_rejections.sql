WITH $recipes
SELECT request_id,
       CASE WHEN country IS NOT NULL THEN 'missing ingredients' WHEN len(ingredients) > 0 THEN 'missing country'
            ELSE 'missing ingredients and country' END AS reason
FROM recipes WHERE country IS NULL OR len(ingredients) = 0
