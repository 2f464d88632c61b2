SELECT
    date, f.id, original_name, name AS name_then, last_edited AS edited_at,
    coalesce(original_name <> name, false) AS differs
FROM campaign_analytics AS f
LEFT JOIN campaign_edits AS e
    ON e.id = f.id AND name IS NOT NULL AND timezone('UTC', last_edited) < date + INTERVAL 15 HOUR
WHERE date IS NOT NULL AND f.id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY date, f.id, original_name ORDER BY last_edited DESC, edit_id DESC
) = 1
