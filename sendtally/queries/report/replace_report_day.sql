-- uses: attribution_report
SELECT date, id, original_name, COLUMNS('^(utm|ga)_')
FROM stored_report WHERE date IS DISTINCT FROM DATE '2022-03-12'
UNION ALL
SELECT date, id, original_name, COLUMNS('^(utm|ga)_')
FROM attribution_report WHERE date = DATE '2022-03-12'
