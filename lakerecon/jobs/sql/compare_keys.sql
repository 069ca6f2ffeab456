-- On which side each table name of an inventory scope is found.
WITH listed AS (
    SELECT DISTINCT schema_name, table_name FROM source_tables WHERE table_name IS NOT NULL
)
SELECT schema_name, table_name,
    CASE
        WHEN r.table_name IS NULL THEN 'source_only'
        WHEN l.table_name IS NULL THEN 'target_only'
        ELSE 'shared'
    END AS side
FROM listed l
FULL JOIN scan_registry r USING (schema_name, table_name)
WHERE schema_name IN (SELECT schema_name FROM sync_scopes WHERE sync_mode = 'inventory')
