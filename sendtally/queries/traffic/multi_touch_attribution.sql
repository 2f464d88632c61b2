-- uses: purchase_touches
WITH shares AS (
    SELECT
        *,
        row_number() OVER (purchase ORDER BY touch_start, touch_session_id) = 1 AS is_first,
        1 / count(*) OVER purchase AS even,
        pow(0.5, age / 7) / sum(pow(0.5, age / 7)) OVER purchase AS decayed
    FROM purchase_touches
    WINDOW purchase AS (PARTITION BY session_id)
)
SELECT
    source, medium, campaign,
    count(DISTINCT session_id) AS purchases,
    sum(if(is_first, value, 0)) AS first_revenue,
    sum(value * even) AS linear_revenue,
    sum(value * decayed) AS decay_revenue
FROM shares
GROUP BY ALL
