-- uses: detail_slim
SELECT
    id, channel_family, name, channels, last_sent, messages,
    count(*) OVER (PARTITION BY channel_family) AS family_size
FROM detail_slim
WHERE last_sent > TIMESTAMPTZ '2022-05-31 15:00:00+00'
    AND last_sent < TIMESTAMPTZ '2022-06-01 15:00:00+00'
