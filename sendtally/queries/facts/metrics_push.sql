-- uses: response_figures
SELECT date, id, channel, variation_name, COLUMNS('^(ios|android)_')
FROM response_figures
WHERE coalesce(ios_sent, android_sent) IS NOT NULL
