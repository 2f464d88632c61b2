-- uses: unique_facts, unique_sessions
WITH days AS (
    SELECT
        date, id, source, medium, campaign,
        coalesce(sum(unique_recipients), 0)::BIGINT AS unique_recipients,
        coalesce(sum(conversions), 0)::BIGINT AS conversions,
        coalesce(sum(revenue), 0) AS revenue
    FROM unique_facts
    WHERE date IS NOT NULL
    GROUP BY ALL
), visited AS (
    SELECT
        days.*,
        count(visits) AS ga_visit,
        count(bounces) AS ga_bounces,
        count(transactions) AS ga_transaction,
        coalesce(sum(web_revenue), 0)::BIGINT AS ga_revenue
    FROM days LEFT JOIN (FROM unique_sessions WHERE tagged) USING (date, source, medium, campaign)
    GROUP BY ALL
)
SELECT
    visited.* RENAME (
        source AS utm_campaign_source, medium AS utm_campaign_medium, campaign AS utm_campaign_name
    ),
    coalesce(sum(conversion), 0)::BIGINT AS bi_conversion,
    coalesce(sum(conversion_revenue), 0) AS bi_revenue
FROM visited
LEFT JOIN (SELECT DISTINCT * FROM bi_conversions) AS sales
    ON sales.date = visited.date
    AND nullif(chnl_no, '') = source
    AND nullif(chnl_detail_no_num, '') = campaign
GROUP BY ALL
