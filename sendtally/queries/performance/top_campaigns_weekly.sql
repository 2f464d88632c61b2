-- uses: unique_facts
WITH weekly AS (
    SELECT
        CAST(date_trunc('week', date) AS DATE) AS week, medium, id,
        coalesce(sum(conversions), 0)::BIGINT AS conversions,
        coalesce(sum(revenue), 0) AS revenue
    FROM unique_facts
    WHERE id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT
    week, medium,
    CAST(row_number() OVER (board ORDER BY conversions DESC, id) AS INTEGER) AS place,
    id, conversions, revenue,
    conversions / nullif(sum(conversions) OVER board, 0) AS conversion_share
FROM weekly
WINDOW board AS (PARTITION BY week, medium)
QUALIFY place <= 10
