-- uses: unique_sessions
WITH daily AS (
    SELECT source, date, count(*) AS n
    FROM unique_sessions WHERE source <> '' AND date IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT source, unnest(dates)::DATE AS date
    FROM (
        SELECT DISTINCT
            source, generate_series(min(date) OVER (), max(date) OVER (), INTERVAL 1 DAY) AS dates
        FROM daily
    )
), histories AS (
    SELECT
        source, date, coalesce(n, 0) AS sessions,
        list(coalesce(n, 0)) OVER (
            PARTITION BY source ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
        ) AS earlier
    FROM calendar LEFT JOIN daily USING (source, date)
)
SELECT
    source, date, sessions,
    list_avg(earlier) AS baseline_mean,
    list_stddev_samp(earlier) AS baseline_sd,
    CASE WHEN list_unique(earlier) > 1 THEN (sessions - baseline_mean) / baseline_sd END AS z
FROM histories
WHERE len(earlier) = 28
