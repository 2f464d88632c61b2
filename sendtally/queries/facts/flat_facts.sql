-- The stored facts with their push structs flat.
SELECT
    date, id, channel, original_name, utm_campaign_source, utm_campaign_medium, utm_campaign_name,
    variation_name,
    ios_push.sent AS ios_sent, ios_push.direct_opens AS ios_direct_opens,
    ios_push.total_opens AS ios_total_opens, ios_push.bounces AS ios_bounces,
    ios_push.body_clicks AS ios_body_clicks,
    android_push.sent AS android_sent, android_push.direct_opens AS android_direct_opens,
    android_push.total_opens AS android_total_opens, android_push.bounces AS android_bounces,
    android_push.body_clicks AS android_body_clicks,
    sent, impressions, clicks, first_button_clicks, second_button_clicks, opens, unique_opens,
    unique_clicks, delivered, COLUMNS('^conversions'), unique_recipients, revenue
FROM campaign_analytics
