WITH $strategy_lists
SELECT seed_code, strategy, place AS rank, code, coalesce(product_name, 'N/A') AS product_name,
       coalesce(brands, 'N/A') AS brands, coalesce(nutriscore_grade, 'unknown') AS nutriscore_grade
FROM lists JOIN products USING (code) WHERE place <= 5
