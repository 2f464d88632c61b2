-- Every metric response once, with the reason if its body is unusable.
SELECT
    request_id, campaign_id AS id, ending_at, fetched_at, body, doc,
    request_id = max(request_id) OVER (PARTITION BY campaign_id, ending_at) AS is_current,
    CASE WHEN regexp_full_match(ending_at, '\d{4}-\d\d-\d\d') THEN TRY_CAST(ending_at AS DATE) END
        AS date,
    json_extract(doc, '$.data[0]') AS point,
    coalesce(json_array_length(doc, '$.data') > 0, false) AS has_data,
    coalesce(json_keys(doc, '$.data[0].messages'), []) AS channels,
    CASE
        WHEN coalesce(body, '') = '' THEN 'empty_body'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN json_type(doc, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_payload'
        WHEN has_data AND len(channels) = 0 THEN 'no_channel'
        WHEN len(channels) = 1 AND channels[1] NOT IN (
            'ios_push', 'android_push', 'webhook', 'email', 'trigger_in_app_message'
        ) THEN 'unknown_channel'
    END AS reason
FROM (SELECT DISTINCT *, TRY_CAST(body AS JSON) AS doc FROM series_responses)
