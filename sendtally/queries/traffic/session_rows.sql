-- Every exported row, flat, with its date parsed.
SELECT
    session_id, visitor_id, visit_start, exported_at,
    CASE WHEN regexp_full_match(date, '\d{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END
        AS date,
    CAST(timezone('UTC', visit_start) + INTERVAL 9 HOUR AS DATE) AS business_day,
    traffic_source.source AS source,
    traffic_source.medium AS medium,
    traffic_source.campaign AS campaign,
    coalesce(source <> '' AND medium <> '' AND campaign <> '', false) AS tagged,
    totals.visits, totals.bounces, totals.transactions,
    totals.total_transaction_revenue AS web_revenue,
    coalesce(totals.transactions > 0, false) AS purchased
FROM web_sessions
