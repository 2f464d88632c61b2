-- uses: day_documents
SELECT date, id, request_id FROM day_documents WHERE has_data
