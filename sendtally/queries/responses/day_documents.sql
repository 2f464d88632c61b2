-- uses: series_documents
-- The response that counts for each campaign and plain date.
SELECT * FROM series_documents WHERE is_current AND date IS NOT NULL
