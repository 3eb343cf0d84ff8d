WITH $strategy_lists,
listed AS (
    SELECT * FROM lists WHERE strategy <> 'nutritional' AND place <= 5
    QUALIFY row_number() OVER (PARTITION BY seed_code, code ORDER BY strategy DESC) = 1
)
SELECT seed_code, row_number() OVER (PARTITION BY seed_code ORDER BY strategy DESC, place)::INT AS rank, code, strategy
FROM listed
