-- uses: day_metrics
SELECT
    date, id, channel, position, variation_name,
    variation_name IS NOT DISTINCT FROM 'Control Group' AS is_control,
    sent, impressions, unique_recipients, conversions, revenue
FROM day_metrics
WHERE position IS NOT NULL
