-- uses: web_totals
SELECT * EXCLUDE (ga_revenue) FROM web_totals
