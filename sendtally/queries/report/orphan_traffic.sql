-- uses: unique_facts, unique_sessions
SELECT
    source, medium, campaign,
    if(known, 'other_day', 'unknown_key') AS reason,
    count(*) AS sessions,
    coalesce(sum(web_revenue), 0)::BIGINT AS web_revenue,
    min(date) AS first_date,
    max(date) AS last_date
FROM unique_sessions
ANTI JOIN unique_facts USING (date, source, medium, campaign)
NATURAL LEFT JOIN (SELECT DISTINCT source, medium, campaign, true AS known FROM unique_facts)
WHERE tagged AND date IS NOT NULL
GROUP BY ALL
