-- uses: unique_facts, unique_sessions
WITH service AS (
    SELECT date, source, campaign, coalesce(sum(revenue), 0) AS service_revenue
    FROM unique_facts GROUP BY ALL
), web AS (
    SELECT date, source, campaign, coalesce(sum(web_revenue), 0) / 1e6 AS web_revenue
    FROM unique_sessions GROUP BY ALL
), books AS (
    SELECT
        date, chnl_no AS source, chnl_detail_no_num AS campaign,
        coalesce(sum(conversion_revenue), 0) AS bi_revenue
    FROM (SELECT DISTINCT * FROM bi_conversions) GROUP BY ALL
)
SELECT *, list_count([service_revenue, web_revenue, bi_revenue])::INTEGER AS found_in
FROM service NATURAL FULL JOIN web NATURAL FULL JOIN books
WHERE date IS NOT NULL AND source <> '' AND campaign <> ''
