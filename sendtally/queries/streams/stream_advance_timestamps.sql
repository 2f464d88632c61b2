-- uses: detail_documents
SELECT id, max(sent_instant) AS last_sent, max(updated_instant) AS updated_at, count(*) AS responses
FROM detail_documents
GROUP BY id
