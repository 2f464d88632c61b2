-- uses: filter_name_date, day_documents
SELECT date, id, name, request_id, if(request_id IS NULL, 'no_response', reason) AS reason
FROM filter_name_date LEFT JOIN day_documents USING (date, id)
