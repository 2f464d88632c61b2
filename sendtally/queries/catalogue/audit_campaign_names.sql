-- uses: filter_name_date
WITH pairs AS (SELECT DISTINCT id, name, string_split(name, '$') AS parts FROM campaigns)
SELECT id, name, 'no_name' AS problem FROM pairs WHERE coalesce(name, '') = ''
UNION ALL
SELECT id, name, 'no_utm' FROM pairs WHERE name <> '' AND len(parts) < 4
UNION ALL
SELECT id, name, 'empty_utm_part' FROM pairs WHERE len(parts) >= 4 AND list_contains(parts[-3:], '')
UNION ALL
SELECT id, name, 'padded_ab_name' FROM pairs
WHERE len(parts) >= 4
    AND list_bool_or([piece LIKE ' %' OR piece LIKE '% ' FOR piece IN string_split(parts[-1], ',')])
UNION ALL
SELECT id, name, 'bad_date_prefix' FROM pairs ANTI JOIN filter_name_date USING (name)
WHERE regexp_matches(name, '^\p{Nd}{6}')
