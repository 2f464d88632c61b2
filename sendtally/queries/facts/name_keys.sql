-- uses: listed_records
-- The UTM triple of every stored or listed name.
SELECT
    name AS original_name,
    if(len(parts) >= 4, parts[-3], '') AS source,
    if(len(parts) >= 4, parts[-2], '') AS medium,
    if(len(parts) >= 4, parts[-1], '') AS campaign
FROM (
    SELECT name, string_split(name, '$') AS parts
    FROM (SELECT name FROM campaigns UNION SELECT name FROM listed_records)
)
