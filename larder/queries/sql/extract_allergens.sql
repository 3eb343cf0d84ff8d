SELECT code, row_number() OVER (PARTITION BY code ORDER BY place)::INT AS allergen_no, allergen
FROM products,
     unnest(['gluten', 'milk', 'egg', 'nut', 'peanut', 'soy', 'fish', 'shellfish', 'sesame', 'sulfite', 'mustard',
             'celery', 'lupin']) WITH ORDINALITY AS known (allergen, place)
WHERE contains(lower(allergens), allergen)
