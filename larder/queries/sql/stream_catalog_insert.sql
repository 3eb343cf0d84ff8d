WITH $messages
SELECT code, feed_id, sent_at, product_name, brands, main_category, nutriscore_grade, energy_100g, countries_tags
FROM arrivals
