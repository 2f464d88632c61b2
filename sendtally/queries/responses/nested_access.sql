-- uses: visited_channels
SELECT date, id, channel, variation_name, entry ->> 'sent' AS sent FROM visited_channels
