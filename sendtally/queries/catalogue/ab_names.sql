-- uses: parse_utm
SELECT
    id,
    utm_campaign_name,
    CAST(generate_subscripts(pieces, 1) - 1 AS INTEGER) AS position,
    unnest(pieces) AS ab_name
FROM (SELECT *, string_split(utm_campaign_name, ',') AS pieces FROM parse_utm)
