-- uses: sales_picks
SELECT *
FROM (
    SELECT date, utm_campaign_source, utm_campaign_name, id, variation_name FROM campaign_analytics
)
NATURAL LEFT JOIN sales_picks
