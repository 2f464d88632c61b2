-- uses: listed_records
SELECT * FROM listed_records
