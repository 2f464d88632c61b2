-- uses: detail_documents
SELECT request_id, id, last_sent, updated_at, channels, messages, archived, draft, extra_keys
FROM detail_documents
WHERE messages IS NOT NULL
