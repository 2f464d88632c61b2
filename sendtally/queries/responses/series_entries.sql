-- uses: series_documents
-- Every variation of every data point. A channel with an empty list has one row without an entry.
WITH points AS (
    SELECT *, unnest(maps) AS messages, generate_subscripts(maps, 1) AS point_number
    FROM (
        SELECT
            request_id, id, ending_at, fetched_at, date, is_current,
            [p -> 'messages' FOR p IN json_extract(doc, '$.data[*]')] AS maps
        FROM series_documents
    )
), lists AS (
    SELECT
        * EXCLUDE (maps, messages),
        len(json_keys(messages)) AS channel_count,
        unnest(json_keys(messages)) AS channel,
        generate_subscripts(json_keys(messages), 1) AS channel_number,
        unnest([json_extract(l, '$[*]') FOR l IN json_extract(messages, '$.*')]) AS entries
    FROM points
)
SELECT
    * EXCLUDE (entries),
    unnest(if(len(entries) = 0, [NULL], entries)) AS entry,
    CAST(generate_subscripts(entries, 1) - 1 AS INTEGER) AS position
FROM lists
