-- uses: upsert_catalogue, session_rows
WITH named AS (
    SELECT
        row_number() OVER () AS row_id, f.*, name, name IS DISTINCT FROM original_name AS stale,
        if(len(string_split(name, '$')) >= 4, string_split(name, '$'), ['', '', '']) AS parts
    FROM campaign_analytics AS f JOIN upsert_catalogue USING (id)
    WHERE date IS NOT NULL AND name IS NOT NULL
), repaired AS (
    SELECT
        row_id, stale, date, id, name AS original_name,
        if(stale, parts[-3], utm_campaign_source) AS utm_campaign_source,
        if(stale, parts[-2], utm_campaign_medium) AS utm_campaign_medium,
        CASE
            WHEN NOT stale THEN utm_campaign_name
            WHEN variation_name = '' THEN ''
            WHEN list_contains(string_split(parts[-1], ','), variation_name) THEN variation_name
            ELSE parts[-1]
        END AS utm_campaign_name
    FROM named
    QUALIFY bool_or(stale) OVER (PARTITION BY date, id)
)
SELECT
    f.date, id, original_name, utm_campaign_source, utm_campaign_medium, utm_campaign_name,
    count(visits) AS ga_visit, count(bounces) AS ga_bounces, count(transactions) AS ga_transaction,
    sum(web_revenue)::BIGINT AS ga_revenue, count(DISTINCT row_id) FILTER (stale) AS rekeyed_rows
FROM repaired AS f
LEFT JOIN session_rows AS s
    ON s.date = f.date AND source = utm_campaign_source AND medium = utm_campaign_medium
    AND campaign = utm_campaign_name
LEFT JOIN bi_conversions AS b
    ON b.date = f.date AND chnl_no = utm_campaign_source AND chnl_detail_no_num = utm_campaign_name
GROUP BY ALL
