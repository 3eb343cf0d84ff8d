$catalog,
texts AS (
    SELECT code AS id,
           regexp_extract_all(repeat(lower(concat_ws(' ', product_name, main_category, ingredients_text, '')), 2),
                  $word)
               AS tokens
    FROM catalog WHERE usable
),
$term_counts,
vocabulary AS (
    SELECT * FROM terms
    WHERE df BETWEEN 3 AND 0.8 * total
      AND term NOT IN ('water', 'salt', 'sugar', 'contains', 'may', 'contain', 'product', 'food', 'ingredients',
                       'natural', 'artificial', 'flavor', 'flavour', 'color', 'colour')
    ORDER BY occurrences DESC, term LIMIT 2000
),
weights AS (SELECT id AS code, term, n * idf AS weight FROM counts JOIN vocabulary USING (term))
