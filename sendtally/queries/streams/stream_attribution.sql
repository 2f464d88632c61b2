-- uses: attribution_counted_once, web_totals
SELECT date, id, COLUMNS('^(utm|ga)_')
FROM attribution_counted_once
SEMI JOIN web_totals USING (date, utm_campaign_source, utm_campaign_medium, utm_campaign_name)
WHERE id IS NOT NULL AND COLUMNS('^utm_') <> ''
