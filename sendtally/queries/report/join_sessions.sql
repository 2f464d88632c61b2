-- uses: web_totals
SELECT *
FROM (SELECT date, COLUMNS('^utm_'), id, variation_name FROM campaign_analytics)
NATURAL LEFT JOIN web_totals
