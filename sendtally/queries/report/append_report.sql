-- uses: attribution_report
SELECT date, id, original_name, COLUMNS('^(utm|ga)_') FROM stored_report
UNION ALL
SELECT date, id, original_name, COLUMNS('^(utm|ga)_') FROM attribution_report
