-- uses: detail_documents
SELECT id, last_sent, updated_at, channels, messages, archived, draft, extra_keys
FROM campaigns JOIN detail_documents USING (id)
WHERE id <> '' AND is_current AND messages IS NOT NULL
