-- uses: stored_records, new_campaigns
SELECT *, false AS added FROM stored_records
UNION ALL
SELECT *, true FROM new_campaigns WHERE last_edited > TIMESTAMPTZ '2022-05-30 15:00:00+00'
