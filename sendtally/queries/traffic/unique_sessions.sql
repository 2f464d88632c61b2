-- uses: session_rows
-- Each session once.
SELECT DISTINCT * FROM session_rows
