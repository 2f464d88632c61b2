-- uses: unique_sessions, unique_facts
-- levenshtein counts bytes, so each pair's code points are first renumbered as single bytes.
WITH triples AS (
    SELECT
        source, medium, campaign,
        bool_or(session_id IS NULL) AS known,
        count(session_id) AS sessions,
        [
            translate(trim(part, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR part IN [source, medium, campaign]
        ] AS folded
    FROM (
        SELECT source, medium, campaign, session_id FROM unique_sessions
        UNION ALL
        SELECT source, medium, campaign, NULL FROM unique_facts
    )
    WHERE source <> '' AND medium <> '' AND campaign <> ''
    GROUP BY source, medium, campaign
), pairs AS MATERIALIZED (
    SELECT
        u.source, u.medium, u.campaign,
        k.source AS matched_source, k.medium AS matched_medium, k.campaign AS matched_campaign,
        regexp_extract_all(u.folded[3], '(?s).') AS a,
        regexp_extract_all(k.folded[3], '(?s).') AS b,
        u.sessions
    FROM triples AS u JOIN triples AS k ON u.folded[1:2] = k.folded[1:2]
    WHERE k.known AND NOT u.known AND levenshtein(u.folded[3], k.folded[3]) <= 8
), measured AS (
    SELECT
        * EXCLUDE (a, b, sessions),
        levenshtein(
            array_to_string([chr(list_position(list_distinct(a || b), c)) FOR c IN a], ''),
            array_to_string([chr(list_position(list_distinct(a || b), c)) FOR c IN b], '')
        )::INTEGER AS distance,
        sessions
    FROM pairs
)
SELECT * FROM measured
WHERE distance <= 2
QUALIFY row_number() OVER (
    PARTITION BY source, medium, campaign
    ORDER BY distance, matched_source, matched_medium, matched_campaign
) = 1
