-- Every detail response that is a JSON object. The messages column is null unless it is usable.
WITH parsed AS (
    SELECT
        request_id,
        campaign_id AS id,
        request_id = max(request_id) OVER (PARTITION BY campaign_id) AS is_current,
        TRY_CAST(body AS JSON) AS doc
    FROM detail_responses
)
SELECT
    request_id,
    id,
    is_current,
    doc ->> 'name' AS name,
    doc ->> 'last_sent' AS last_sent,
    doc ->> 'updated_at' AS updated_at,
    from_json(doc -> 'channels', '["VARCHAR"]') AS channel_list,
    array_to_string(channel_list, ',') AS channels,
    CAST(
        CASE json_type(doc, '$.messages')
            WHEN 'OBJECT' THEN len(json_keys(doc, '$.messages'))
            WHEN 'ARRAY' THEN json_array_length(doc, '$.messages')
        END AS INTEGER
    ) AS messages,
    CAST(doc ->> 'archived' AS BOOLEAN) AS archived,
    CAST(doc ->> 'draft' AS BOOLEAN) AS draft,
    array_to_string(
        list_sort(list_filter(json_keys(doc), lambda key: key NOT IN (
            'last_sent', 'updated_at', 'channels', 'messages', 'archived', 'draft',
            'conversion_behaviors', 'message'
        ))),
        ','
    ) AS extra_keys,
    TRY_CAST(regexp_replace(last_sent, '(T[0-9:.]+)$', '\1Z') AS TIMESTAMPTZ) AS sent_instant,
    TRY_CAST(regexp_replace(updated_at, '(T[0-9:.]+)$', '\1Z') AS TIMESTAMPTZ) AS updated_instant,
    CASE WHEN last_sent[20:] = 'Z' OR length(last_sent) = 25
        THEN timezone('UTC', try_strptime(last_sent[:19], '%Y-%m-%dT%H:%M:%S'))
    END AS sent_as_written
FROM parsed
WHERE json_type(doc) = 'OBJECT'
