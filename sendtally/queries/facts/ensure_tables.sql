-- uses: flat_facts, load_push_table
SELECT
    table_name,
    regexp_replace(column_name, '^(ios|android)_', '\1_push.') AS field,
    CAST(position AS INTEGER) AS position,
    replace(lower(split_part(column_type, ' ', 1)), 'varchar', 'string') AS data_type,
    if(table_name = 'campaign_analytics', (SELECT count(*) FROM flat_facts), 0) AS table_rows
FROM (
    SELECT 'campaign_analytics' AS table_name, row_number() OVER () AS position, *
    FROM (DESCRIBE SELECT * FROM flat_facts)
    UNION ALL
    SELECT 'campaign_analytics_push', row_number() OVER (), *
    FROM (DESCRIBE SELECT * FROM load_push_table)
)
