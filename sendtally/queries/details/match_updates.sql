-- uses: stream_advance_timestamps
SELECT
    id, stored.last_sent, stored.updated_at, responses IS NOT NULL AS matched,
    reported.last_sent AS reported_last_sent, reported.updated_at AS reported_updated_at
FROM campaign_details AS stored LEFT JOIN stream_advance_timestamps AS reported USING (id)
