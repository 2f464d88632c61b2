SELECT
    id,
    name,
    if(len(parts) >= 4, parts[-3], '') AS utm_campaign_source,
    if(len(parts) >= 4, parts[-2], '') AS utm_campaign_medium,
    if(len(parts) >= 4, parts[-1], '') AS utm_campaign_name
FROM (SELECT *, string_split(name, '$') AS parts FROM campaigns)
