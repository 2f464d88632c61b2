-- uses: series_documents
SELECT
    timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS hour_start,
    count(*) AS responses,
    count(*) FILTER (json_type(doc, '$.data') IS DISTINCT FROM 'ARRAY') AS failed,
    count(*) FILTER (json_type(doc, '$.data') = 'ARRAY' AND NOT has_data) AS without_data,
    failed / responses AS failure_rate
FROM series_documents
GROUP BY hour_start
