-- uses: flat_facts
SELECT date, original_name, id, variation_name, sent, android_sent, ios_sent
FROM flat_facts
ORDER BY ALL NULLS FIRST
