-- uses: unique_facts, unique_sessions
WITH credited AS (
    SELECT s.*, max(f.date) AS send_date
    FROM unique_sessions AS s JOIN unique_facts AS f USING (source, medium, campaign)
    WHERE tagged AND s.date - f.date BETWEEN 0 AND 6
    GROUP BY ALL
)
SELECT
    send_date, source, medium, campaign,
    CAST(date - send_date AS INTEGER) AS lag_days,
    count(*) AS sessions,
    count(*) FILTER (purchased) AS purchases,
    coalesce(sum(web_revenue), 0)::BIGINT AS web_revenue
FROM credited
GROUP BY ALL
