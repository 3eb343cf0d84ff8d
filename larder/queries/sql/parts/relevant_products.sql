relevant_products AS (
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, code)::INT AS rank,
           code, product_name, score
    FROM pairs JOIN relevance USING (request_id, code)
    WHERE (grade IS NULL OR nutriscore_grade = grade) AND (category IS NULL OR main_category = category)
      AND (brand IS NULL OR contains(lower(brands), lower(brand)))
    QUALIFY rank <= coalesce(max_results, 20)
)
