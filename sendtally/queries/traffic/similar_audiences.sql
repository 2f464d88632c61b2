-- uses: session_rows
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY campaign) AS visitors
    FROM (SELECT DISTINCT campaign, visitor_id FROM session_rows WHERE campaign <> '')
    QUALIFY visitors >= 10
)
SELECT
    a.campaign AS campaign_a, b.campaign AS campaign_b,
    a.visitors AS visitors_a, b.visitors AS visitors_b,
    count(*) AS shared,
    count(*) / (a.visitors + b.visitors - count(*)) AS jaccard
FROM audiences AS a JOIN audiences AS b ON a.visitor_id = b.visitor_id AND a.campaign < b.campaign
GROUP BY a.campaign, b.campaign, a.visitors, b.visitors
HAVING jaccard >= 0.4
