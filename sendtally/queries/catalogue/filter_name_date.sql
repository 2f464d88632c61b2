SELECT CAST(try_strptime('20' || name[:6], '%Y%m%d') AS DATE) AS date, id, name
FROM campaigns
WHERE regexp_matches(name, '^[0-9]{6}_.') AND date IS NOT NULL
