SELECT
    id, name, last_edited,
    CASE
        WHEN NOT bool_or(edit_id IS NULL) OVER (PARTITION BY id) THEN 'inserted'
        WHEN edit_id IS NOT NULL THEN 'updated'
        ELSE 'kept'
    END AS action
FROM (SELECT * FROM campaigns UNION ALL BY NAME SELECT * FROM campaign_edits)
WHERE id <> ''
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY last_edited DESC NULLS LAST, edit_id DESC NULLS LAST, name DESC NULLS LAST
) = 1
