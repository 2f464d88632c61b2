-- uses: listed_records
SELECT * FROM listed_records WHERE last_edited > TIMESTAMPTZ '2022-05-30 15:00:00+00'
