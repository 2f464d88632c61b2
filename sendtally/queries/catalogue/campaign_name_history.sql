WITH states AS (
    SELECT id, name, last_edited FROM campaign_edits
    WHERE id <> '' AND name IS NOT NULL AND last_edited IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, last_edited ORDER BY edit_id DESC) = 1
), changes AS (
    SELECT * FROM states
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY id ORDER BY last_edited)
)
SELECT
    id,
    CAST(row_number() OVER history AS INTEGER) AS version,
    name,
    last_edited AS valid_from,
    lead(last_edited) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY id ORDER BY last_edited)
