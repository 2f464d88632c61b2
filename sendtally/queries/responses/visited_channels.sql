-- uses: day_metrics
-- The first variations of a multi-channel day, up to its first channel with an empty list.
SELECT * FROM day_metrics
WHERE channel_count > 1 AND coalesce(position, 0) = 0
QUALIFY bool_and(position IS NOT NULL) OVER (PARTITION BY request_id ORDER BY channel_number)
