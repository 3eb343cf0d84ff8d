WITH $catalog
SELECT code, product_name, main_category, $healthy_score AS healthy_score
FROM catalog WHERE healthy_score >= 7 AND NOT regexp_matches(filtered, 'gluten|milk|eggs|nuts|soy')
