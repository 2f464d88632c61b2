SELECT
    date,
    count(*) AS session_rows,
    CASE WHEN regexp_full_match(date, '\d{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END
        AS day
FROM web_sessions
GROUP BY date
