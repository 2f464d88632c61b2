-- uses: unique_facts
SELECT
    id,
    sum(ios_push.sent)::BIGINT AS ios_sent,
    sum(android_push.sent)::BIGINT AS android_sent,
    coalesce(sum(ios_push.total_opens), 0) / ios_sent AS ios_open_rate,
    coalesce(sum(android_push.total_opens), 0) / android_sent AS android_open_rate,
    coalesce(sum(ios_push.bounces), 0) / ios_sent AS ios_bounce_rate,
    coalesce(sum(android_push.bounces), 0) / android_sent AS android_bounce_rate,
    ios_open_rate / nullif(android_open_rate, 0) AS open_ratio
FROM unique_facts
WHERE id IS NOT NULL AND ios_push.sent > 0 AND android_push.sent > 0
GROUP BY id
