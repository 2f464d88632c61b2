-- uses: sort_report
SELECT
    date, id, original_name, count(original_name) AS name_count,
    sent, android_sent, ios_sent, ga_visit, bi_conversion
FROM sort_report
WHERE date > DATE '2022-06-05'
GROUP BY ALL
ORDER BY date, original_name NULLS FIRST, id NULLS FIRST
