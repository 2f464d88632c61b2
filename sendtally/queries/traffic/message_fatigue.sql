-- uses: unique_sessions
WITH touches AS (
    SELECT t.session_id, t.bounces, t.purchased, count(e.session_id) AS earlier
    FROM unique_sessions AS t
    LEFT JOIN unique_sessions AS e
        ON e.visitor_id = t.visitor_id AND e.tagged
        AND t.business_day - e.business_day BETWEEN 1 AND 7
    WHERE t.tagged
    GROUP BY ALL
)
SELECT
    least(earlier, 1 << floor(log2(greatest(earlier, 1)))::BIGINT) AS earlier_touches,
    count(*) AS touches,
    count(bounces) AS bounces,
    count(*) FILTER (purchased) AS purchases,
    count(bounces) / count(*) AS bounce_rate,
    purchases / count(*) AS purchase_rate
FROM touches
GROUP BY earlier_touches
