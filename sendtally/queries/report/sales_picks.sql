-- uses: scan_bi
-- The least sales row of each date and link, with the number of its rows.
SELECT *, count(*) OVER link AS sales_rows
FROM scan_bi
WINDOW link AS (PARTITION BY date, utm_campaign_source, utm_campaign_name)
QUALIFY row_number() OVER (link ORDER BY bi_conversion NULLS FIRST, bi_revenue NULLS FIRST) = 1
