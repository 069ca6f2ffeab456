-- The inventory entry listed last for each table.
SELECT schema_name, table_name, entry_id, storage_location, table_format,
    coalesce(len(table_columns), 0)::INT AS column_count, count(*) OVER listed AS entries
FROM (SELECT DISTINCT * FROM source_tables)
WHERE schema_name IS NOT NULL AND table_name IS NOT NULL
WINDOW listed AS (PARTITION BY schema_name, table_name)
QUALIFY entry_id = max(entry_id) OVER listed
