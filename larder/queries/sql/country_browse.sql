WITH $search_pairs
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY code)::INT AS rank, code, product_name
FROM pairs WHERE country IS NOT NULL AND in_country
QUALIFY rank <= coalesce(max_results, 50)
