SELECT
    date, id, original_name, COLUMNS('^utm_'), channel,
    ios_push.sent AS ios_sent, ios_push.direct_opens AS ios_direct_opens,
    ios_push.total_opens AS ios_total_opens, ios_push.bounces AS ios_bounces,
    ios_push.body_clicks AS ios_body_clicks,
    android_push.sent AS android_sent, android_push.direct_opens AS android_direct_opens,
    android_push.total_opens AS android_total_opens, android_push.bounces AS android_bounces,
    android_push.body_clicks AS android_body_clicks,
    COLUMNS('^sent|opens|clicks|delivered|impressions|conversion|recipients|revenue|^ga_')
FROM stored_report
ORDER BY date NULLS FIRST
