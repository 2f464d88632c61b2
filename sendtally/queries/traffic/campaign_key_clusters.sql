-- uses: parse_utm
WITH RECURSIVE holders AS (
    SELECT id, [utm_campaign_source, utm_campaign_medium, piece] AS key
    FROM (SELECT *, unnest(string_split(utm_campaign_name, ',')) AS piece FROM parse_utm)
    WHERE id <> '' AND NOT list_contains(key, '')
), links AS (
    SELECT DISTINCT a.id, b.id AS other FROM holders AS a JOIN holders AS b USING (key)
), reached(origin, id) AS (
    SELECT DISTINCT id, id FROM campaigns ANTI JOIN (FROM links WHERE other < id) USING (id)
    WHERE id <> ''
    UNION
    SELECT origin, other FROM reached JOIN links USING (id)
)
SELECT id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY id
