-- uses: flat_facts
SELECT *, count(*) AS copies FROM flat_facts GROUP BY ALL
