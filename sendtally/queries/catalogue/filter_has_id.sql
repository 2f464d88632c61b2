-- uses: stored_records
SELECT * FROM stored_records WHERE id <> ''
