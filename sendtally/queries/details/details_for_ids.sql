-- uses: detail_documents
SELECT id, d.name, last_sent, updated_at, channels, messages, archived, draft
FROM campaign_edits JOIN detail_documents AS d USING (id)
WHERE is_current AND messages IS NOT NULL
