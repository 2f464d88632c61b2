SELECT
    timezone('UTC', CAST(date AS TIMESTAMP)) AS date,
    channel, original_name, COLUMNS('^utm_'), variation_name AS varation_name,
    ios_push.sent AS ios_sent, ios_push.direct_opens AS ios_direct_opens,
    ios_push.total_opens AS ios_total_opens, ios_push.bounces AS ios_bounces,
    ios_push.body_clicks AS ios_body_clicks,
    android_push.sent AS android_sent, android_push.direct_opens AS android_direct_opens,
    android_push.total_opens AS android_total_opens, android_push.bounces AS android_bounces,
    android_push.body_clicks AS android_body_clicks,
    COLUMNS('^conversions'), unique_recipients, TRY_CAST(trunc(revenue) AS BIGINT) AS revenue
FROM campaign_analytics
WHERE ios_push IS NOT NULL OR android_push IS NOT NULL
