-- uses: unique_sessions
SELECT
    business_day AS day, source, medium,
    count(*) AS sessions,
    count(*) FILTER (purchased) AS purchases,
    coalesce(sum(web_revenue), 0)::BIGINT AS web_revenue,
    count(*) FILTER (epoch_us(exported_at) - epoch_us(visit_start) > 86400e6) AS late_sessions
FROM unique_sessions
GROUP BY ALL
