-- uses: advance_timestamps
SELECT id, last_sent, updated_at FROM advance_timestamps
