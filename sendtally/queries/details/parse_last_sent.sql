-- uses: detail_documents
SELECT request_id, last_sent, sent_as_written AS as_written, sent_instant AS instant
FROM detail_documents
WHERE messages IS NOT NULL
