-- uses: fact_states
-- The least fact row of each campaign day, with the number of its rows.
SELECT
    state, date, id, original_name, COLUMNS('^utm_'), channel, COLUMNS('^(ios|android)_'),
    sent, opens, unique_opens, unique_clicks, delivered, impressions, clicks,
    COLUMNS('button_clicks|^conversions'), unique_recipients, revenue,
    count(*) OVER campaign_day AS fact_rows
FROM (
    SELECT row_number() OVER () AS place, *
    FROM (
        SELECT
            variation_name, channel, COLUMNS('^(ios|android)_'),
            sent, opens, unique_opens, unique_clicks, delivered, impressions, clicks,
            COLUMNS('button_clicks|^conversions'), unique_recipients, revenue,
            state, date, id, original_name, COLUMNS('^utm_')
        FROM fact_states
        ORDER BY ALL NULLS FIRST
    )
)
WINDOW campaign_day AS (
    PARTITION BY
        state, date, id, original_name, utm_campaign_source, utm_campaign_medium, utm_campaign_name
)
QUALIFY place = min(place) OVER campaign_day
