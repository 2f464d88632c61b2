-- uses: stored_records
SELECT * FROM stored_records WHERE contains(name, '2206')
