-- The registered tables that differ from their last descriptor.
SELECT k.schema_name, k.table_name,
    r.location <> coalesce(k.storage_location, '') AS location_changed,
    coalesce(s.table_columns, []) IS DISTINCT FROM coalesce(c.table_columns, []) AS columns_changed,
    r.location AS old_location, coalesce(k.storage_location, '') AS new_location
FROM keep_last k
JOIN scan_registry r USING (schema_name, table_name)
JOIN catalog_tables c USING (schema_name, table_name)
JOIN (SELECT DISTINCT entry_id, table_columns FROM source_tables) s USING (entry_id)
WHERE location_changed OR columns_changed
