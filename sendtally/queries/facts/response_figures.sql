-- uses: day_metrics, day_documents, visited_channels, require_push
-- The figures of every fact row that the responses give, before the catalogue names them.
WITH counted AS (
    SELECT * REPLACE (coalesce(variation_name, '') AS variation_name)
    FROM day_metrics
    WHERE channel_count = 1 AND variation_name IS DISTINCT FROM 'Control Group'
), pushes AS (
    SELECT * FROM counted WHERE sent <> 0
    UNION ALL
    SELECT * FROM visited_channels WHERE sent <> 0
), ios AS (
    SELECT request_id, position, COLUMNS('^(sent|(direct|total)_opens|bo.*)$') AS 'ios_\1'
    FROM pushes WHERE channel = 'ios_push'
), android AS (
    SELECT request_id, position, COLUMNS('^(sent|(direct|total)_opens|bo.*)$') AS 'android_\1'
    FROM pushes WHERE channel = 'android_push'
), own_counters AS (
    SELECT request_id, position
    FROM counted WHERE channel IN ('ios_push', 'android_push') AND sent <> 0
    UNION ALL BY NAME
    SELECT request_id, position, sent FROM counted WHERE channel = 'webhook' AND sent <> 0
    UNION ALL BY NAME
    SELECT request_id, position, impressions, clicks, first_button_clicks, second_button_clicks
    FROM counted WHERE channel = 'trigger_in_app_message' AND impressions <> 0
    UNION ALL BY NAME
    SELECT request_id, position, sent, clicks, opens, unique_opens, unique_clicks, delivered
    FROM counted WHERE channel = 'email' AND sent <> 0
), outcomes AS (
    SELECT
        request_id, position, date, id, channel, variation_name,
        COLUMNS('^conversions|recipients'), revenue
    FROM counted SEMI JOIN own_counters USING (request_id, position)
    UNION ALL
    SELECT
        request_id, 0, date, id, array_to_string(channels, ','), NULL,
        trunc(COLUMNS('^conversions|recipients'))::BIGINT, revenue
    FROM (
        SELECT *, unnest(from_json(point, '{
            "conversions": "DOUBLE", "conversions1": "DOUBLE", "conversions2": "DOUBLE",
            "conversions3": "DOUBLE", "unique_recipients": "DOUBLE", "revenue": "DOUBLE"
        }'))
        FROM day_documents SEMI JOIN (FROM require_push WHERE kept) USING (date, id)
    )
), figures AS (
    SELECT
        ios.* EXCLUDE (request_id, position),
        android.* EXCLUDE (request_id, position),
        own_counters.* EXCLUDE (request_id, position),
        outcomes.* EXCLUDE (request_id, position)
    FROM outcomes
    LEFT JOIN ios USING (request_id, position)
    LEFT JOIN android USING (request_id, position)
    LEFT JOIN own_counters USING (request_id, position)
)
SELECT
    date, id, channel, variation_name,
    nullif(COLUMNS(* EXCLUDE (date, id, channel, variation_name)), 0)
FROM figures
