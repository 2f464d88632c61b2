WITH current AS (
    SELECT campaign_id, TRY_CAST(body AS JSON) -> 'messages' AS messages
    FROM detail_responses
    QUALIFY request_id = max(request_id) OVER (PARTITION BY campaign_id)
)
SELECT
    campaign_id AS id,
    entry.key AS message_key,
    CASE WHEN json_type(entry.value, '$.channel') = 'VARCHAR' THEN entry.value ->> 'channel' END
        AS channel,
    CASE WHEN json_type(entry.value, '$.name') = 'VARCHAR' THEN entry.value ->> 'name' END AS name,
    CASE WHEN json_type(entry.value, '$.text') = 'VARCHAR' THEN entry.value ->> 'text' END AS text
FROM current, json_each(messages) AS entry
WHERE entry.type = 'OBJECT'
