WITH $nearest_by_ingredients
SELECT seed_code, place AS rank, code, product_name, nutriscore_grade, similarity FROM nearest WHERE place <= 5
