-- What table sync does to each table.
SELECT schema_name, table_name,
    CASE action
        WHEN 'add' THEN if(table_type IS NULL, 'added', 'blocked')
        WHEN 'update' THEN 'updated'
        WHEN 'remove' THEN 'removed'
        ELSE 'unchanged'
    END AS outcome,
    if(outcome = 'blocked', table_comment, new_location) AS location
FROM diff_tables
LEFT JOIN catalog_tables USING (schema_name, table_name)
