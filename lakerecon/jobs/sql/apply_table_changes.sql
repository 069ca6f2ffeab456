-- The registry after table sync.
WITH merged AS (
    SELECT *, action = 'update' OR (action = 'add' AND table_type IS NULL) AS written
    FROM catalog_tables
    FULL JOIN diff_tables USING (schema_name, table_name)
    WHERE action IS DISTINCT FROM 'remove'
)
SELECT schema_name, table_name,
    if(written, 'EXTERNAL', table_type) AS table_type,
    if(written, 'DELTA', table_format) AS table_format,
    if(written, new_location, table_comment) AS table_comment
FROM merged
