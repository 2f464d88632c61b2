SELECT DISTINCT
    date,
    strftime(date, '%Y-%m-%d') AS ending_at,
    strftime(date, '%Y%m%d') AS session_date,
    strftime(date, '%y%m%d') AS name_prefix,
    timezone('UTC', date - INTERVAL 9 HOUR) AS starts_at,
    timezone('UTC', date + INTERVAL 15 HOUR) AS ends_at
FROM campaign_analytics
WHERE date IS NOT NULL
