-- uses: flat_facts, possible_facts
-- The facts to report: as 'stored', and after a backfill of one 'day' or of the whole 'range'.
WITH fresh AS (
    SELECT 'day' AS state, * EXCLUDE (listed_edit, is_one_off)
    FROM possible_facts
    WHERE is_one_off AND coalesce(listed_edit > TIMESTAMPTZ '2022-05-30 15:00:00+00', true)
    UNION ALL
    SELECT 'range', * EXCLUDE (listed_edit, is_one_off)
    FROM possible_facts
    WHERE is_one_off AND coalesce(listed_edit > TIMESTAMPTZ '2022-03-05 15:00:00+00', true)
), merged AS (
    SELECT * FROM (SELECT unnest(['stored', 'day', 'range']) AS state, * FROM flat_facts)
    ANTI JOIN fresh USING (state, date, id)
    UNION ALL
    SELECT * FROM fresh
)
SELECT * FROM merged
WHERE CASE state
    WHEN 'day' THEN date = DATE '2022-06-01'
    WHEN 'range' THEN date BETWEEN DATE '2022-03-07' AND DATE '2022-06-26'
    ELSE date IS NOT NULL
END
