-- uses: series_for_day
SELECT * REPLACE (
    nullif(unique_recipients, 0) AS unique_recipients,
    nullif(conversions, 0) AS conversions,
    nullif(revenue, 0) AS revenue
)
FROM series_for_day
