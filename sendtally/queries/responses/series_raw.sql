-- uses: series_documents
SELECT id, request_id, ending_at, fetched_at, body
FROM campaigns JOIN series_documents USING (id)
WHERE is_current AND ending_at = '2022-06-01'
