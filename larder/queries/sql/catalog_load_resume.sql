WITH $records
SELECT file_name, count(*) AS records,
       count(*) FILTER (status = 'malformed') AS malformed, count(*) FILTER (status = 'header') AS header,
       count(*) FILTER (status = 'keyless') AS keyless, count(*) FILTER (status = 'skipped') AS skipped,
       count(*) FILTER (status = 'failed') AS failed, count(*) FILTER (status = 'inserted') AS inserted,
       skipped + failed + inserted AS processed
FROM records GROUP BY file_name
