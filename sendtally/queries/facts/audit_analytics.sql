-- uses: flat_facts
SELECT date, id, original_name, count(original_name) AS name_count, sent, android_sent, ios_sent
FROM flat_facts
WHERE date > DATE '2022-05-30'
GROUP BY ALL
ORDER BY date, original_name NULLS FIRST, id NULLS FIRST
