-- The action for every table of a storage scope.
WITH scopes AS (
    SELECT schema_name, bucket_uri FROM sync_scopes
    WHERE sync_mode = 'storage' AND regexp_full_match(schema_name, '[\w-]+')
        AND bucket_uri IS NOT NULL
), desired AS (
    SELECT t.schema_name, table_name, location, version,
        list_transform(fields, lambda f: {name: f.name, type: f.type, nullable: f.nullable})
            AS table_columns
    FROM discover_tables t
    SEMI JOIN scopes USING (schema_name, bucket_uri)
    JOIN readable_documents d ON d.bucket_uri = t.bucket_uri AND d.object_key = t.metadata_key
    WHERE regexp_full_match(table_name, '[\w-]+')
    QUALIFY metadata_key = max(metadata_key) OVER (PARTITION BY t.schema_name, table_name)
), registered AS (
    SELECT * FROM scan_registry
    JOIN catalog_tables USING (schema_name, table_name)
    SEMI JOIN scopes USING (schema_name)
)
SELECT schema_name, table_name,
    CASE
        WHEN r.location IS NULL THEN 'add'
        WHEN d.location IS NULL THEN 'remove'
        WHEN d.location <> r.location
            OR d.table_columns IS DISTINCT FROM coalesce(r.table_columns, []) THEN 'update'
        ELSE 'unchanged'
    END AS action,
    r.location AS old_location, d.location AS new_location, version,
    len(d.table_columns)::INT AS column_count
FROM desired d
FULL JOIN registered r USING (schema_name, table_name)
