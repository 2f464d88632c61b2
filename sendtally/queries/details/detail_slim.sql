-- uses: detail_documents
SELECT
    CASE WHEN CAST(timezone('UTC', sent_as_written) AS TIME) <> TIME '15:00:00'
        THEN CAST(timezone('UTC', sent_as_written) + INTERVAL 9 HOUR AS DATE)
    END AS send_day,
    CASE
        WHEN list_has_any(channel_list, ['ios_push', 'android_push']) THEN 'push'
        WHEN list_contains(channel_list, 'trigger_in_app_message') THEN 'inappmsg'
        ELSE channel_list[1]
    END AS channel_family,
    id, name, channels, sent_as_written AS last_sent, updated_at, messages, extra_keys
FROM detail_documents
WHERE is_current AND messages IS NOT NULL AND len(channel_list) > 0
