WITH $search_pairs,
$relevance,
$relevant_products
SELECT request_id, rank, code, score FROM relevant_products
