-- uses: web_totals
SELECT date, COLUMNS('^utm_'), ga_revenue FROM web_totals
