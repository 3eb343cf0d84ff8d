WITH counts AS (
    SELECT {total: count(*), filled: count(COLUMNS(*)), kinds: count(DISTINCT [COLUMNS(*)])} FROM product_dump
)
SELECT column_name, c.total AS total_rows, count(*) OVER ()::INT AS total_columns, c.total - c.filled AS null_count,
       c.filled AS non_null_count, c.kinds AS distinct_count, 100 * null_count / nullif(c.total, 0) AS null_percentage,
       100 * c.filled / nullif(c.total, 0) AS fill_rate
FROM counts UNPIVOT (c FOR column_name IN (COLUMNS(*)))
