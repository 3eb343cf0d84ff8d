country IS NULL OR len([1 FOR tag IN markets IF contains(tag, country)]) > 0 AS in_country,
preference IS NULL OR contains(lower(packaging), lower(preference)) AS packaging_ok,
len([1 FOR x IN excluded IF contains(lower(allergens), x)]) = 0 AS allergens_ok,
len(grades) = 0 OR list_contains(grades, letter) AS grades_ok
