-- uses: attribution_report, web_totals
SELECT
    date,
    sum(reported)::BIGINT AS reported_visits,
    coalesce(sum(claimants * ga_visit), 0)::BIGINT AS credited_visits,
    coalesce(sum(ga_visit), 0)::BIGINT AS matched_visits,
    reported_visits / nullif(matched_visits, 0) AS inflation
FROM (
    SELECT date, COLUMNS('^utm_'), sum(ga_visit) AS reported, count(*) AS claimants
    FROM attribution_report
    GROUP BY ALL
)
NATURAL LEFT JOIN web_totals
GROUP BY date
