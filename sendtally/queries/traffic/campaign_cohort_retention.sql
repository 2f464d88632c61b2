-- uses: unique_sessions
WITH entries AS (
    SELECT *, CAST(date_trunc('week', business_day) AS DATE) AS cohort_week
    FROM unique_sessions
    WHERE tagged
    QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY visit_start, session_id) = 1
)
SELECT
    cohort_week,
    e.source,
    CAST((s.business_day - cohort_week) // 7 AS INTEGER) AS week_offset,
    cohort_size,
    count(DISTINCT visitor_id) AS visitors,
    count(DISTINCT visitor_id) FILTER (s.purchased) AS buyers,
    coalesce(sum(s.web_revenue), 0)::BIGINT AS web_revenue
FROM (SELECT *, count(*) OVER (PARTITION BY cohort_week, source) AS cohort_size FROM entries) AS e
JOIN unique_sessions AS s USING (visitor_id)
WHERE (s.visit_start, s.session_id) >= (e.visit_start, e.session_id)
GROUP BY ALL
