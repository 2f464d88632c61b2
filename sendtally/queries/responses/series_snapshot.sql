-- uses: series_entries
SELECT
    id, name, name AS utm_source, channel, position,
    entry ->> 'variation_name' AS variation_name,
    CAST(entry AS VARCHAR) AS variation
FROM campaigns LEFT JOIN (
    SELECT * FROM series_entries
    WHERE is_current AND point_number = 1 AND ending_at = '2022-06-01T15:00:00'
) USING (id)
WHERE id <> ''
