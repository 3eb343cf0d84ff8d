WITH firsts AS (
    SELECT s.code AS seed_code, min(p.code, 10) AS codes
    FROM products s, products p
    WHERE p.code <> s.code
      AND (p.main_category = s.main_category OR p.nutriscore_grade = s.nutriscore_grade OR p.brands = s.brands)
    GROUP BY s.code
),
lists AS (SELECT seed_code, generate_subscripts(codes, 1)::INT AS rank, unnest(codes) AS code FROM firsts)
SELECT lists.*, coalesce(p.main_category = s.main_category, false) AS shares_category,
       coalesce(p.nutriscore_grade = s.nutriscore_grade, false) AS shares_grade,
       coalesce(p.brands = s.brands, false) AS shares_brand
FROM lists JOIN products s ON s.code = seed_code JOIN products p ON p.code = lists.code
