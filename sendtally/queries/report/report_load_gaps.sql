WITH known AS (SELECT DISTINCT date, id, original_name, COLUMNS('^utm_') FROM campaign_analytics),
reported AS (SELECT date, id, original_name, COLUMNS('^utm_') FROM stored_report),
findings AS (
    SELECT date, 'fact' AS kind FROM known
    UNION ALL SELECT date, 'report' FROM reported
    UNION ALL SELECT date, 'missing' FROM (FROM known EXCEPT FROM reported)
    UNION ALL SELECT date, 'unknown' FROM (FROM reported EXCEPT FROM known)
    UNION ALL SELECT date, 'surplus' FROM (FROM reported EXCEPT ALL SELECT DISTINCT * FROM reported)
)
SELECT
    date,
    count(*) FILTER (kind = 'fact') AS fact_groups,
    count(*) FILTER (kind = 'report') AS report_rows,
    count(*) FILTER (kind = 'missing') AS missing_groups,
    count(*) FILTER (kind = 'unknown') AS unknown_groups,
    count(*) FILTER (kind = 'surplus') AS surplus_rows
FROM findings
WHERE date IS NOT NULL
GROUP BY date
