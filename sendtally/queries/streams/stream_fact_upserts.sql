-- uses: normalize_analytics
SELECT * FROM normalize_analytics
