-- uses: flat_facts
SELECT * FROM flat_facts WHERE date = DATE '2022-06-01'
