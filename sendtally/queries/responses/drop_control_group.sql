-- uses: day_metrics
SELECT date, id, channel, position, variation_name
FROM day_metrics
WHERE channel_count = 1 AND position IS NOT NULL AND variation_name IS DISTINCT FROM 'Control Group'
