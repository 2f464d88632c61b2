-- uses: day_metrics
SELECT date, id, channel, position, variation_name
FROM day_metrics
WHERE channel_count = 1 AND if(channel = 'trigger_in_app_message', impressions, sent) <> 0
