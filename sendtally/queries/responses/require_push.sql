-- uses: route_channels, visited_channels
SELECT
    date,
    id,
    coalesce(pushed AND NOT unreadable, false) AS kept,
    CASE WHEN unreadable THEN 'missing_sent' END AS reason
FROM route_channels LEFT JOIN (
    SELECT
        date,
        id,
        bool_or(sent IS NULL) AS unreadable,
        bool_or(channel IN ('ios_push', 'android_push') AND sent <> 0) AS pushed
    FROM visited_channels
    GROUP BY ALL
) USING (date, id)
WHERE multi_channel
