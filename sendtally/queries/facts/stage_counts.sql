-- uses: filter_name_date, day_documents, backfill_one_off
SELECT
    date,
    count(*) AS selected,
    count(request_id) AS answered,
    count(*) FILTER (has_data) AS with_data,
    coalesce(max(loaded), 0) AS fact_rows
FROM filter_name_date
LEFT JOIN day_documents USING (date, id)
LEFT JOIN (SELECT date, count(*) AS loaded FROM backfill_one_off GROUP BY date) USING (date)
GROUP BY date
