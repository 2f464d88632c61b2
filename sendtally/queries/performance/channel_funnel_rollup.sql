-- uses: unique_facts
WITH totals AS (
    SELECT
        ['channel_week', 'channel', 'week', 'all'][grouping(channel, week) + 1] AS level,
        channel,
        week,
        sum(list_sum([0, sent, impressions, ios_push.sent, android_push.sent]))::BIGINT AS messages,
        sum(list_sum([0, unique_opens, ios_push.total_opens, android_push.total_opens]))::BIGINT
            AS opens,
        sum(list_sum([0, clicks, ios_push.body_clicks, android_push.body_clicks]))::BIGINT
            AS clicks,
        coalesce(sum(conversions), 0)::BIGINT AS conversions,
        coalesce(sum(revenue), 0) AS revenue
    FROM (SELECT *, CAST(date_trunc('week', date) AS DATE) AS week FROM unique_facts)
    WHERE date IS NOT NULL
    GROUP BY CUBE (channel, week)
    HAVING count(*) > 0
)
SELECT
    *,
    CASE WHEN messages > 0 THEN opens / messages END AS open_rate,
    CASE WHEN messages > 0 THEN clicks / messages END AS click_rate,
    CASE WHEN messages > 0 THEN conversions / messages END AS conversion_rate
FROM totals
