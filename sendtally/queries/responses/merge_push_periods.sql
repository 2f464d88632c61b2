-- uses: series_metrics
SELECT
    id, ending_at, channel, variation_api_id,
    count(*) AS entries,
    coalesce(sum(COLUMNS([
        'sent', 'direct_opens', 'total_opens', 'bounces', 'body_clicks', 'conversions',
        'unique_recipients'
    ])), 0)::BIGINT,
    coalesce(sum(revenue), 0) AS revenue
FROM series_metrics
WHERE is_current AND channel IN ('ios_push', 'android_push') AND variation_api_id IS NOT NULL
GROUP BY id, ending_at, channel, variation_api_id
