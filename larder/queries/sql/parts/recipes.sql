recipes AS (
    SELECT $form_fields,
           [lower(trim(x, $white_space)) FOR x IN coalesce(ingredients, []) IF trim(x, $white_space) <> '']
               AS ingredients,
           [lower(trim(x, $white_space)) FOR x IN coalesce(diets, [])] AS diets,
           lower(coalesce(recipe_description, '')) AS description
    FROM recipe_requests
)
