-- uses: detail_slim
SELECT id, channels, channel_family FROM detail_slim
