-- uses: stored_records, rename_campaigns, advance_timestamps
WITH target AS (
    SELECT id FROM campaign_edits
    WHERE id <> '' AND id IN (SELECT id FROM campaigns) AND id IN (SELECT id FROM campaign_details)
        AND id IN (SELECT campaign_id FROM detail_responses)
    GROUP BY id
    ORDER BY count(DISTINCT edit_id) DESC, id
    LIMIT 1
)
SELECT
    table_name, id, name, tags, last_edited, is_api_campaign, last_sent, updated_at, schedule_type,
    targeted
FROM (
    SELECT 'campaigns' AS table_name, *, false AS targeted
    FROM stored_records ANTI JOIN target USING (id)
    UNION ALL BY NAME SELECT 'campaigns' AS table_name, *, true AS targeted
    FROM rename_campaigns SEMI JOIN target USING (id)
    UNION ALL BY NAME SELECT 'campaign_details' AS table_name, *, false AS targeted
    FROM campaign_details ANTI JOIN target USING (id)
    UNION ALL BY NAME SELECT 'campaign_details' AS table_name, *, true AS targeted
    FROM advance_timestamps SEMI JOIN target USING (id)
)
