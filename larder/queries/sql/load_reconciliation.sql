WITH $records,
$catalog,
source AS (
    SELECT count(*) AS source_records, count(*) FILTER (status = 'inserted') AS missing_codes
    FROM records WHERE status IN ('skipped', 'failed', 'inserted')
),
target AS (SELECT count(*) AS target_records, $nutrient_means FROM catalog)
SELECT source_records, target_records, if(source_records = 0, 0, 100 * target_records / source_records) AS success_rate,
       missing_codes, least(5, target_records)::INT AS sample_size, COLUMNS('^avg_')
FROM source, target
