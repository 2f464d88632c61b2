-- uses: day_metrics, day_documents, require_push
WITH reported AS (
    SELECT
        date, id, unique_recipients, conversions, revenue,
        CASE
            WHEN variation_name = 'Control Group' THEN 'control_group'
            WHEN channel NOT IN (
                'ios_push', 'android_push', 'webhook', 'email', 'trigger_in_app_message'
            ) THEN 'unknown_channel'
            WHEN if(channel = 'trigger_in_app_message', impressions, sent) <> 0 THEN 'loaded'
            ELSE 'inactive'
        END AS outcome
    FROM day_metrics
    WHERE channel_count = 1 AND json_type(entry) = 'OBJECT'
    UNION ALL
    SELECT
        date, id,
        trunc(TRY_CAST(point ->> 'unique_recipients' AS DOUBLE))::BIGINT,
        trunc(TRY_CAST(point ->> 'conversions' AS DOUBLE))::BIGINT,
        TRY_CAST(point ->> 'revenue' AS DOUBLE),
        if(kept, 'loaded', 'multi_channel')
    FROM day_documents JOIN require_push USING (date, id)
)
SELECT
    date,
    if(id IN (SELECT id FROM campaigns), outcome, 'not_catalogued') AS fate,
    count(*) AS items,
    coalesce(sum(unique_recipients), 0)::BIGINT AS recipients,
    coalesce(sum(conversions), 0)::BIGINT AS conversions,
    coalesce(sum(revenue), 0) AS revenue
FROM reported
GROUP BY date, fate
