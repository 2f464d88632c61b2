-- uses: listed_records
WITH listed AS (SELECT id, count(*) AS n FROM listed_records GROUP BY id),
stored AS (SELECT id, count(*) AS n FROM campaigns GROUP BY id),
renamed AS (
    SELECT id FROM listed_records ANTI JOIN campaigns USING (id, name) WHERE name IS NOT NULL
)
SELECT
    id,
    CASE
        WHEN stored.n IS NULL THEN 'not_stored'
        WHEN listed.n IS NULL THEN 'not_listed'
        WHEN id IN (SELECT id FROM renamed) THEN 'renamed'
        WHEN stored.n > 1 THEN 'repeated'
    END AS finding,
    coalesce(listed.n, 0) AS listed_rows,
    coalesce(stored.n, 0) AS stored_rows
FROM listed FULL JOIN stored USING (id)
WHERE id <> '' AND finding IS NOT NULL
