SELECT id, edit_id, name, last_edited
FROM campaign_edits ANTI JOIN campaigns USING (id)
WHERE id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY edit_id) = 1
