-- uses: listed_records
SELECT * FROM listed_records ANTI JOIN campaigns USING (id) WHERE id <> ''
