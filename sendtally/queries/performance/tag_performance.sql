-- uses: unique_facts
WITH tagged AS (
    SELECT DISTINCT
        id,
        translate(
            trim(unnest(tags), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS tag
    FROM campaigns
)
SELECT
    tag,
    count(DISTINCT tagged.id) AS campaigns,
    count(DISTINCT unique_facts.id) AS active_campaigns,
    coalesce(sum(unique_recipients), 0)::BIGINT AS recipients,
    coalesce(sum(conversions), 0)::BIGINT AS conversions,
    coalesce(sum(revenue), 0) AS revenue
FROM tagged LEFT JOIN unique_facts ON tagged.id = unique_facts.id
WHERE tagged.id <> '' AND tag <> ''
GROUP BY tag
