-- uses: unique_sessions
-- Every purchase paired with each of its visitor's touches of the 30 days before.
SELECT
    p.session_id,
    coalesce(p.web_revenue, 0)::DOUBLE AS value,
    t.session_id AS touch_session_id,
    t.visit_start AS touch_start,
    t.source, t.medium, t.campaign,
    (epoch_us(p.visit_start) - epoch_us(t.visit_start)) / 86400e6 AS age
FROM unique_sessions AS p JOIN unique_sessions AS t USING (visitor_id)
WHERE p.purchased AND t.tagged AND age <= 30
    AND (t.visit_start, t.session_id) <= (p.visit_start, p.session_id)
