WITH $catalog
SELECT completeness, count(*) AS product_count,
       least(15, coalesce(1 + 15 * (details - min(details) OVER ())
                              // nullif(max(details) OVER () - min(details) OVER (), 0), 8))::INT AS histogram_bin
FROM catalog WHERE usable GROUP BY completeness, details
