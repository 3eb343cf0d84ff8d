SELECT row_number() OVER (ORDER BY count(*) DESC, brands)::INT AS rank, brands, count(*) AS product_count
FROM products WHERE brands <> '' GROUP BY brands
QUALIFY rank <= 50
