-- Each stored fact row once, with its tracking key named as in sessions.
SELECT DISTINCT
    *, utm_campaign_source AS source, utm_campaign_medium AS medium, utm_campaign_name AS campaign
FROM campaign_analytics
