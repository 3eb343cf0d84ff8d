WITH $ingredient_model
SELECT feed_id, term, count(*) * idf AS weight
FROM (SELECT feed_id, unnest(regexp_extract_all(lower(ingredients_text), $word)) AS term
      FROM (SELECT DISTINCT feed_id, ingredients_text FROM product_feed))
JOIN vocabulary USING (term)
GROUP BY feed_id, term, idf
