-- The action and the stored row of every table of an inventory scope.
WITH merged AS (
    SELECT *, action IN ('update', 'remove') OR table_type IS NULL AS written
    FROM inventory_changes
    LEFT JOIN catalog_tables USING (schema_name, table_name)
)
SELECT schema_name, table_name, action,
    if(written, new_location, table_comment) AS location,
    CASE WHEN action <> 'remove' THEN coalesce(len(if(written, new_columns, table_columns)), 0)::INT
    END AS column_count
FROM merged
