-- uses: normalize_analytics
SELECT
    date, id, channel, original_name, COLUMNS('^(utm_|ios_|android_|conversions)'),
    unique_recipients, revenue
FROM normalize_analytics
WHERE variation_name IS NULL
