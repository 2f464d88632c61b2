-- uses: sync_catalogue, flat_facts
WITH report AS (
    SELECT date, id, ios_push.sent AS ios_sent, android_push.sent AS android_sent FROM stored_report
), stored (phase, table_name, date, id, ios_sent, android_sent) AS (
    SELECT 'before', 'stored_report', * FROM report
    UNION ALL SELECT 'after', 'stored_report', * FROM report
    WHERE date IS DISTINCT FROM DATE '2022-03-12'
    UNION ALL SELECT 'before', 'campaign_analytics', date, id, ios_sent, android_sent
    FROM flat_facts
    UNION ALL SELECT 'after', 'campaign_analytics', date, id, ios_sent, android_sent
    FROM (SELECT DISTINCT * FROM flat_facts)
    UNION ALL SELECT 'before', 'campaigns', NULL, id, 0, 0 FROM campaigns
    UNION ALL SELECT 'after', 'campaigns', NULL, id, 0, 0 FROM sync_catalogue
)
SELECT
    phase, table_name, date, count(*) AS row_count, count(DISTINCT id) AS ids,
    (coalesce(sum(ios_sent), 0) + coalesce(sum(android_sent), 0))::BIGINT AS push_sent
FROM stored
GROUP BY ALL
