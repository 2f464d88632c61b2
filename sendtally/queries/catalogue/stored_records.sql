-- The catalogue with its tags as text.
SELECT * REPLACE (array_to_string(list_filter(tags, lambda tag: tag IS NOT NULL), '|') AS tags)
FROM campaigns
