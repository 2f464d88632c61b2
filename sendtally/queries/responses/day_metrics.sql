-- uses: series_metrics
-- The entries of the first data point that counts for each campaign and plain date.
SELECT * FROM series_metrics WHERE is_current AND date IS NOT NULL AND point_number = 1
