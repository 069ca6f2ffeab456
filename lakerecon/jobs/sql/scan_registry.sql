-- The external tables that syncs manage.
SELECT schema_name, table_name, cluster_id, coalesce(table_comment, '') AS location
FROM catalog_tables
JOIN sync_scopes USING (schema_name)
WHERE table_type = 'EXTERNAL'
    AND regexp_full_match(schema_name, '[\w-]+') AND regexp_full_match(table_name, '[\w-]+')
