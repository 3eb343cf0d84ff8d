WITH pieces AS (
    SELECT code, place, regexp_replace(regexp_replace(piece, '\([^)]*%[^)]*\)', '', 'g'), '[0-9]+%', '', 'g') AS piece
    FROM products, unnest(regexp_split_to_array(ingredients_text, '[,;.]')) WITH ORDINALITY AS cut (piece, place)
),
names AS (SELECT *, array_to_string(regexp_extract_all(lower(piece), '[a-z0-9]+'), ' ') AS ingredient FROM pieces)
SELECT code, row_number() OVER (PARTITION BY code ORDER BY place)::INT AS ingredient_no, ingredient
FROM names WHERE length(ingredient) > 1
QUALIFY ingredient_no <= 20
