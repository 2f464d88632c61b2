-- uses: session_rows
SELECT session_id, date, source, medium, campaign, visits, bounces, transactions, web_revenue
FROM session_rows
WHERE date = DATE '2022-06-01'
