WITH delivered AS (
    SELECT NULL AS envelope, $product_fields, allergens, countries, ecoscore_grade, nova_group, fiber_100g, sodium_100g
    FROM product_dump
),
$cleaned
SELECT $product_fields, allergens, countries, ecoscore_grade, nova_group, fiber_100g, sodium_100g
FROM cleaned WHERE code IS NOT NULL
