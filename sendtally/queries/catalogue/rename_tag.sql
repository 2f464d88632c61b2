SELECT id, name, new_name, 'Name changes: ' || name AS tag
FROM campaigns
JOIN (SELECT id, last(name ORDER BY edit_id) AS new_name FROM campaign_edits GROUP BY id) USING (id)
WHERE name <> new_name
