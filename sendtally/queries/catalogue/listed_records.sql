-- The records on each listing's unbroken run of full pages from page 0.
WITH current AS (
    SELECT listing_id, page, TRY_CAST(body AS JSON) AS doc
    FROM list_pages
    QUALIFY row_number() OVER (PARTITION BY listing_id, page ORDER BY request_id DESC) = 1
), walked AS (
    SELECT doc FROM current
    WHERE page >= 0 AND json_array_length(doc, '$.campaigns') > 0
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY page) = page + 1
)
SELECT
    entry ->> 'id' AS id,
    entry ->> 'name' AS name,
    array_to_string(from_json(entry -> 'tags', '["VARCHAR"]'), '|') AS tags,
    TRY_CAST(regexp_replace(entry ->> 'last_edited', '(T[0-9:.]+)$', '\1Z') AS TIMESTAMPTZ)
        AS last_edited,
    CAST(entry ->> 'is_api_campaign' AS BOOLEAN) AS is_api_campaign
FROM (SELECT unnest(json_extract(doc, '$.campaigns[*]')) AS entry FROM walked)
