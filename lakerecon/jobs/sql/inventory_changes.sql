-- The action for every table of an inventory scope, with its desired location and columns.
WITH scopes AS (
    SELECT schema_name FROM sync_scopes
    WHERE sync_mode = 'inventory' AND regexp_full_match(schema_name, '[\w-]+')
), desired AS (
    SELECT * FROM source_tables
    ANTI JOIN validate_descriptors USING (entry_id)
    SEMI JOIN scopes USING (schema_name)
    QUALIFY row_number() OVER (PARTITION BY schema_name, table_name ORDER BY entry_id DESC) = 1
), registered AS (
    SELECT * FROM scan_registry
    JOIN catalog_tables USING (schema_name, table_name)
    SEMI JOIN scopes USING (schema_name)
)
SELECT schema_name, table_name,
    CASE
        WHEN r.location IS NULL THEN 'add'
        WHEN d.entry_id IS NULL THEN 'remove'
        WHEN d.storage_location <> r.location
            OR coalesce(d.table_columns, []) IS DISTINCT FROM coalesce(r.table_columns, [])
            THEN 'update'
        ELSE 'unchanged'
    END AS action,
    d.storage_location AS new_location, d.table_columns AS new_columns
FROM desired d
FULL JOIN registered r USING (schema_name, table_name)
