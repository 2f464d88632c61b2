-- uses: series_documents
WITH verdicts AS (
    SELECT
        source_table,
        request_id,
        CASE
            WHEN coalesce(body, '') = '' THEN 'empty_body'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN source_table = 'list_pages'
                THEN if(json_type(doc, '$.campaigns') = 'ARRAY', NULL, 'no_payload')
            WHEN coalesce(json_type(doc, '$.messages'), '') NOT IN ('OBJECT', 'ARRAY')
                THEN 'no_payload'
            WHEN coalesce(json_array_length(doc, '$.channels'), 0) = 0 THEN 'no_channel'
        END AS reason
    FROM (
        SELECT 'list_pages' AS source_table, request_id, body, TRY_CAST(body AS JSON) AS doc
        FROM list_pages
        UNION ALL
        SELECT 'detail_responses', request_id, body, TRY_CAST(body AS JSON) FROM detail_responses
    )
    UNION ALL
    SELECT
        'series_responses',
        request_id,
        CASE
            WHEN reason IS NOT NULL THEN reason
            WHEN NOT regexp_full_match(ending_at, '\d{4}-\d\d-\d\d(T15:00:00)?')
                OR TRY_CAST(ending_at[:10] AS DATE) IS NULL THEN 'bad_day'
        END
    FROM series_documents
)
SELECT * FROM verdicts WHERE reason IS NOT NULL
