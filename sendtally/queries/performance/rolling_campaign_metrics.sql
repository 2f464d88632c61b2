-- uses: campaign_day_totals
SELECT
    id, today.date, today.recipients, today.conversions,
    (sum(past.recipients) FILTER (today.date - past.date < 7))::BIGINT AS recipients_7d,
    (sum(past.conversions) FILTER (today.date - past.date < 7))::BIGINT AS conversions_7d,
    CASE WHEN recipients_7d > 0 THEN conversions_7d / recipients_7d END AS rate_7d,
    sum(past.revenue) AS revenue_to_date,
    min(nullif(today.date - past.date, 0))::INTEGER AS days_since_previous
FROM campaign_day_totals AS today JOIN campaign_day_totals AS past USING (id)
WHERE past.date <= today.date
GROUP BY id, today.date, today.recipients, today.conversions
