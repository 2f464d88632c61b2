-- uses: stored_records, new_campaigns
SELECT * FROM stored_records UNION ALL SELECT * FROM new_campaigns
