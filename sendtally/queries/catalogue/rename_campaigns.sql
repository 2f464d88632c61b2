WITH stored AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, * FROM campaigns
), states AS (
    SELECT row_id, NULL AS edit_id, name, last_edited FROM stored
    UNION ALL
    SELECT row_id, e.edit_id, e.name, e.last_edited
    FROM stored JOIN (SELECT DISTINCT * FROM campaign_edits) AS e USING (id)
), steps AS (
    SELECT *, lag(name) OVER (PARTITION BY row_id ORDER BY edit_id NULLS FIRST) AS old_name
    FROM states
), final AS (
    SELECT
        row_id,
        last(name ORDER BY edit_id NULLS FIRST) AS name,
        last(last_edited ORDER BY edit_id NULLS FIRST) AS last_edited,
        list('Name changes: ' || old_name ORDER BY edit_id) FILTER (old_name <> name) AS added
    FROM steps
    GROUP BY row_id
)
SELECT
    id,
    final.name,
    array_to_string(
        list_filter(if(added IS NULL, tags, list_concat(tags, added)), lambda tag: tag IS NOT NULL),
        '|'
    ) AS tags,
    final.last_edited,
    is_api_campaign
FROM stored JOIN final USING (row_id)
