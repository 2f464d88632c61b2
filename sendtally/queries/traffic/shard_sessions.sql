-- uses: unique_sessions
SELECT
    date AS day,
    count(*) AS sessions,
    count(DISTINCT visitor_id) AS visitors,
    coalesce(sum(web_revenue), 0)::BIGINT AS web_revenue
FROM unique_sessions
GROUP BY date
