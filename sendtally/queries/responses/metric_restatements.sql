-- uses: series_documents
WITH figures AS (
    SELECT
        id AS campaign_id, ending_at, request_id, fetched_at,
        coalesce(trunc(TRY_CAST(point ->> 'conversions' AS DOUBLE)), 0)::BIGINT AS conversions,
        coalesce(TRY_CAST(point ->> 'revenue' AS DOUBLE), 0) AS revenue
    FROM series_documents
    WHERE has_data
), steps AS (
    SELECT
        *,
        conversions <> lag(conversions) OVER history OR revenue <> lag(revenue) OVER history
            AS changed
    FROM figures
    WINDOW history AS (PARTITION BY campaign_id, ending_at ORDER BY request_id)
)
SELECT
    campaign_id,
    ending_at,
    count(*) AS fetches,
    count(*) FILTER (changed) AS changes,
    arg_min(conversions, request_id) AS first_conversions,
    arg_max(conversions, request_id) AS last_conversions,
    arg_min(revenue, request_id) AS first_revenue,
    arg_max(revenue, request_id) AS last_revenue,
    arg_max(fetched_at, request_id) FILTER (changed) AS last_change_at
FROM steps
GROUP BY ALL
HAVING fetches > 1
