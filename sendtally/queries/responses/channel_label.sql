-- uses: day_documents
SELECT date, id, array_to_string(channels, ',') AS channel
FROM day_documents
WHERE len(channels) > 0
