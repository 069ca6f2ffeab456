-- The tables whose tags may be synced.
SELECT schema_name, table_name, cluster_id, sync_mode, snapshot_id
FROM (
    SELECT schema_name, table_name, 'tables_and_tags' AS sync_mode FROM build_descriptors
    UNION ALL
    SELECT schema_name, table_name, 'tags' FROM scan_registry
)
JOIN sync_scopes USING (schema_name, sync_mode)
JOIN current_fetches USING (cluster_id)
