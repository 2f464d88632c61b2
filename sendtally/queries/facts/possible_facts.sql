-- uses: response_figures, new_campaigns, name_keys
-- The facts of the stored campaigns, and of listed ones (listed_edit) that a sync could add.
SELECT
    listed_edit,
    regexp_matches(name, '^' || strftime(date, '%y%m%d') || '_.')
        AND year(date) BETWEEN 2000 AND 2099 AS is_one_off,
    date, id, channel, original_name,
    source AS utm_campaign_source,
    medium AS utm_campaign_medium,
    CASE
        WHEN variation_name = '' THEN ''
        WHEN list_contains(string_split(campaign, ','), variation_name) THEN variation_name
        ELSE campaign
    END AS utm_campaign_name,
    response_figures.* EXCLUDE (date, id, channel)
FROM (
    SELECT id, name, NULL AS listed_edit FROM campaigns
    UNION ALL
    SELECT id, name, last_edited FROM new_campaigns WHERE last_edited IS NOT NULL
)
JOIN name_keys ON name IS NOT DISTINCT FROM original_name
JOIN response_figures USING (id)
