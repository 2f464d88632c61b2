-- uses: day_documents
SELECT
    date,
    id,
    name AS original_name,
    trunc(TRY_CAST(point ->> 'unique_recipients' AS DOUBLE))::BIGINT AS unique_recipients,
    trunc(TRY_CAST(point ->> 'conversions' AS DOUBLE))::BIGINT AS conversions,
    TRY_CAST(point ->> 'revenue' AS DOUBLE) AS revenue
FROM campaigns JOIN day_documents USING (id)
WHERE has_data
