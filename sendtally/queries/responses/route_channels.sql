-- uses: day_documents
SELECT date, id, len(channels) > 1 AS multi_channel FROM day_documents WHERE len(channels) > 0
