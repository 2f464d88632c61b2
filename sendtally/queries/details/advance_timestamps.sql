-- uses: stream_advance_timestamps
SELECT
    id,
    greatest(stored.last_sent, reported.last_sent) AS last_sent,
    greatest(stored.updated_at, reported.updated_at) AS updated_at,
    schedule_type
FROM campaign_details AS stored LEFT JOIN stream_advance_timestamps AS reported USING (id)
