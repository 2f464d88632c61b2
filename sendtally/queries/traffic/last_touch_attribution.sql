-- uses: purchase_touches
SELECT
    session_id, visitor_id, web_revenue, touch_session_id, touch_start,
    t.source, t.medium, t.campaign
FROM unique_sessions LEFT JOIN purchase_touches AS t USING (session_id)
WHERE purchased
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY age, touch_session_id DESC) = 1
