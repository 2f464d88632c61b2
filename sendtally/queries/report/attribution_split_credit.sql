-- uses: unique_facts, unique_sessions
WITH claims AS (
    SELECT date, id, source, medium, campaign, sum(greatest(unique_recipients, 0)) AS weight
    FROM unique_facts
    WHERE date IS NOT NULL AND id <> '' AND source <> '' AND medium <> '' AND campaign <> ''
    GROUP BY ALL
), shares AS (
    SELECT
        * EXCLUDE (weight),
        count(*) OVER pool AS claimants,
        coalesce(weight / nullif(sum(weight) OVER pool, 0), 1 / count(*) OVER pool) AS share
    FROM claims
    WINDOW pool AS (PARTITION BY date, source, medium, campaign)
)
SELECT
    shares.*,
    sum(if(session_id IS NULL, 0, share)) AS sessions,
    sum(share * coalesce(web_revenue, 0)) AS web_revenue
FROM shares LEFT JOIN unique_sessions USING (date, source, medium, campaign)
GROUP BY ALL
