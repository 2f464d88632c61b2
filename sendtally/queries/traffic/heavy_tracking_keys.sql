-- uses: session_rows
SELECT source, medium, campaign, count(*) AS session_rows
FROM session_rows
GROUP BY ALL
HAVING count(*) * 500 >= (SELECT count(*) FROM web_sessions)
