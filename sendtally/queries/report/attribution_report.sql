-- uses: report_states
SELECT * EXCLUDE (state) FROM report_states WHERE state = 'stored' ORDER BY date
