-- uses: normalize_analytics
SELECT * FROM normalize_analytics WHERE variation_name IS NOT NULL
