-- The keys that each table owns before a run.
SELECT schema_name, table_name, tag_key, true AS owned
FROM import_manifest
WHERE in_use
