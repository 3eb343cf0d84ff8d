keywords AS (
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY min(place))::INT AS keyword_no, keyword
    FROM recipe_requests,
         unnest(regexp_extract_all(lower(recipe_description), '[\pL\pN_]+')) WITH ORDINALITY AS runs (keyword, place)
    WHERE regexp_full_match(keyword, '[a-z]{3,}')
      AND keyword NOT IN ('cook', 'bake', 'fry', 'boil', 'steam', 'roast', 'grill', 'saute', 'simmer', 'mix', 'blend',
                          'chop', 'slice', 'dice', 'mince', 'stir', 'heat', 'cool', 'recipe', 'dish', 'meal', 'serve',
                          'add', 'remove', 'pour', 'cups', 'tbsp', 'tsp', 'minutes', 'hours', 'degrees', 'temperature',
                          'oven', 'pan', 'pot')
    GROUP BY request_id, keyword
    QUALIFY keyword_no <= 10
)
