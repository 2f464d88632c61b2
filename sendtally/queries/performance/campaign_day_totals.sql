-- uses: unique_facts
-- Outcomes per campaign and date.
SELECT
    id,
    date,
    coalesce(sum(unique_recipients), 0)::BIGINT AS recipients,
    coalesce(sum(conversions), 0)::BIGINT AS conversions,
    coalesce(sum(revenue), 0) AS revenue
FROM unique_facts
WHERE id IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
