SELECT row_number() OVER (ORDER BY count(*) DESC, country_list)::INT AS rank, country_list, count(*) AS product_count
FROM (SELECT array_to_string(countries_tags, ',') AS country_list FROM products
WHERE lower(nutriscore_grade) IN ('a', 'b'))
WHERE country_list <> '' GROUP BY country_list
QUALIFY rank <= 10
