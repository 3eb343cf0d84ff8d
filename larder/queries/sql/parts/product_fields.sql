code, product_name, image_url, ingredients_text, categories, brands, labels_tags, main_category, countries_tags,
origins, manufacturing_places, nutriscore_score, nutriscore_grade, energy_100g, fat_100g, saturated_fat_100g,
carbohydrates_100g, sugars_100g, proteins_100g, salt_100g, packaging, additives_tags
