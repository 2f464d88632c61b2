-- uses: series_entries
SELECT
    channel,
    field,
    CASE
        WHEN json_type(content) = 'VARCHAR' THEN 'string'
        WHEN json_type(content) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE coalesce(lower(json_type(content)), 'null')
    END AS json_type,
    count(*) AS occurrences,
    min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen
FROM (
    SELECT *, unnest(json_keys(entry)) AS field, unnest(json_extract(entry, '$.*')) AS content
    FROM series_entries
)
GROUP BY ALL
