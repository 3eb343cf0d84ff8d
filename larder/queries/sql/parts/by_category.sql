by_category AS (
    SELECT s.code AS seed_code, row_number() OVER (PARTITION BY s.code ORDER BY p.code)::INT AS rank, p.code
    FROM seeds s JOIN catalog p ON p.main_category = s.main_category AND p.code <> s.code
    WHERE s.main_category <> ''
)
