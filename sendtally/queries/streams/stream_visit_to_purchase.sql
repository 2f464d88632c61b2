-- uses: unique_sessions
SELECT
    t.session_id AS touch_session_id, p.session_id AS purchase_session_id, visitor_id,
    t.source, t.medium, t.campaign, p.visit_start AS purchase_start, p.web_revenue
FROM unique_sessions AS t JOIN unique_sessions AS p USING (visitor_id)
WHERE t.tagged AND p.purchased
    AND epoch_us(p.visit_start) - epoch_us(t.visit_start) BETWEEN 0 AND 86400e6
