seeds AS (SELECT * FROM catalog WHERE code IN (SELECT product_code FROM recommend_requests))
