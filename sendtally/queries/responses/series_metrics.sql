-- uses: series_entries
-- The entries with their metrics as numbers.
WITH texts AS (
    SELECT *, unnest(from_json(entry, '{
        "variation_name": "VARCHAR", "variation_api_id": "VARCHAR", "revenue": "DOUBLE"
    }')), from_json(entry, '{
        "sent": "DOUBLE", "direct_opens": "DOUBLE", "total_opens": "DOUBLE", "bounces": "DOUBLE",
        "body_clicks": "DOUBLE", "impressions": "DOUBLE", "clicks": "DOUBLE",
        "first_button_clicks": "DOUBLE", "second_button_clicks": "DOUBLE", "opens": "DOUBLE",
        "unique_opens": "DOUBLE", "unique_clicks": "DOUBLE", "delivered": "DOUBLE",
        "conversions": "DOUBLE", "conversions1": "DOUBLE", "conversions2": "DOUBLE",
        "conversions3": "DOUBLE", "unique_recipients": "DOUBLE"
    }') AS counters
    FROM series_entries
)
SELECT
    request_id, id, ending_at, date, is_current, point_number, channel_count, channel_number,
    channel, position, entry, variation_name, variation_api_id, revenue,
    trunc(COLUMNS('sent|opens|bounces|clicks|impressions|delivered|conversions|recipients'))::BIGINT
FROM (SELECT *, unnest(counters) FROM texts)
