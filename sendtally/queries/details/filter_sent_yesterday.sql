-- uses: recently_sent
SELECT id, last_sent FROM recently_sent
