-- uses: fact_picks
SELECT * EXCLUDE (state) FROM fact_picks WHERE state = 'stored'
