-- uses: session_rows
-- Web figures per date and UTM triple, repeated rows included.
SELECT
    date,
    source AS utm_campaign_source,
    medium AS utm_campaign_medium,
    campaign AS utm_campaign_name,
    count(visits) AS ga_visit,
    count(bounces) AS ga_bounces,
    count(transactions) AS ga_transaction,
    sum(web_revenue)::BIGINT AS ga_revenue
FROM session_rows
WHERE COLUMNS(['date', 'source', 'medium', 'campaign']) IS NOT NULL
GROUP BY ALL
