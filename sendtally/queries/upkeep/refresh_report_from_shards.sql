-- uses: unique_sessions
WITH touched AS (
    SELECT DISTINCT date FROM unique_sessions
    WHERE exported_at >= TIMESTAMPTZ '2022-06-25 15:00:00+00'
)
SELECT date, id, original_name, COLUMNS('^(utm|ga)_'), false AS refreshed
FROM stored_report ANTI JOIN touched USING (date)
UNION ALL
SELECT
    f.date, id, original_name, utm_campaign_source, utm_campaign_medium, utm_campaign_name,
    count(visits), count(bounces), count(transactions), sum(web_revenue)::BIGINT, true
FROM (FROM campaign_analytics SEMI JOIN touched USING (date)) AS f
LEFT JOIN unique_sessions AS s
    ON s.date = f.date AND source = utm_campaign_source AND medium = utm_campaign_medium
    AND campaign = utm_campaign_name
LEFT JOIN bi_conversions AS b
    ON b.date = f.date AND chnl_no = utm_campaign_source AND chnl_detail_no_num = utm_campaign_name
GROUP BY ALL
