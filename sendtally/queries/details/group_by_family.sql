-- uses: detail_slim
SELECT send_day, channel_family, count(*) AS campaigns, sum(messages)::BIGINT AS messages
FROM detail_slim
WHERE send_day IS NOT NULL
GROUP BY ALL
