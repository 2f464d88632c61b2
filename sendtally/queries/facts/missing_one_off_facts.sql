-- uses: filter_name_date
SELECT date, id, count(DISTINCT request_id) AS responses, max(fetched_at) AS last_fetched
FROM filter_name_date
ANTI JOIN campaign_analytics USING (date, id)
LEFT JOIN series_responses ON campaign_id = id AND ending_at = CAST(date AS VARCHAR)
WHERE id <> ''
GROUP BY ALL
