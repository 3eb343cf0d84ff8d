WITH $extracted
SELECT nullif(COLUMNS(*), '') FROM (SELECT $product_fields FROM extracted)
