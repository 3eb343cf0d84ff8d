SELECT *, row_number() OVER (PARTITION BY field_name ORDER BY field_value) AS sort_no
FROM (SELECT 'main_category' AS field_name, main_category AS field_value FROM products
      UNION SELECT 'countries_tags', array_to_string(countries_tags, ',') FROM products)
WHERE field_value <> ''
