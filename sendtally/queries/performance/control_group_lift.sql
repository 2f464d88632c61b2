-- uses: flatten_all_variations
SELECT
    id,
    coalesce(sum(unique_recipients) FILTER (NOT is_control), 0)::BIGINT AS treated_recipients,
    coalesce(sum(conversions) FILTER (NOT is_control), 0)::BIGINT AS treated_conversions,
    coalesce(sum(unique_recipients) FILTER (is_control), 0)::BIGINT AS control_recipients,
    coalesce(sum(conversions) FILTER (is_control), 0)::BIGINT AS control_conversions,
    treated_recipients * control_conversions / control_recipients AS expected_conversions,
    treated_conversions / nullif(expected_conversions, 0) AS lift
FROM flatten_all_variations
GROUP BY id
HAVING treated_recipients > 0 AND control_recipients > 0
