-- uses: series_documents
SELECT request_id, id, date, has_data, reason
FROM series_responses JOIN series_documents USING (request_id)
