-- uses: validate_responses, lookup_responses
WITH pages AS (
    SELECT *, json_array_length(TRY_CAST(body AS JSON), '$.campaigns') AS n
    FROM list_pages
    QUALIFY request_id = max(request_id) OVER (PARTITION BY listing_id, page)
), walks AS (
    SELECT listing_id, unnest(range(greatest(max(page), 0) + 2))::INTEGER AS page
    FROM pages GROUP BY listing_id
), requests AS (
    SELECT 'list_pages' AS source_table, listing_id, page, request_id
    FROM walks LEFT JOIN pages USING (listing_id, page)
    WHERE coalesce(n, 0) = 0
    QUALIFY page = min(page) OVER (PARTITION BY listing_id)
    UNION ALL BY NAME
    SELECT 'detail_responses' AS source_table, id, max(request_id) AS request_id
    FROM campaigns LEFT JOIN detail_responses ON campaign_id = id
    WHERE id <> ''
    GROUP BY id
    UNION ALL BY NAME
    SELECT DISTINCT 'series_responses' AS source_table, id, date, request_id
    FROM lookup_responses
    WHERE id <> ''
)
SELECT source_table, coalesce(reason, 'no_response') AS reason, listing_id, page, id, date
FROM requests LEFT JOIN validate_responses USING (source_table, request_id)
WHERE request_id IS NULL OR reason IN ('empty_body', 'bad_json', 'no_payload')
