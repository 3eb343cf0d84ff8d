WITH $catalog,
$screened
SELECT code, vegan, vegetarian, gluten_free, dairy_free FROM screened
