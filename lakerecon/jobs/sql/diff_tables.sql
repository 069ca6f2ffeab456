-- The action for every desired or registered table of a live scope.
WITH registered AS (
    SELECT * FROM scan_registry SEMI JOIN live_scopes USING (schema_name)
)
SELECT schema_name, table_name,
    CASE
        WHEN r.location IS NULL THEN 'add'
        WHEN d.location IS NULL THEN 'remove'
        WHEN d.location <> r.location THEN 'update'
        ELSE 'unchanged'
    END AS action,
    r.location AS old_location, d.location AS new_location
FROM build_descriptors d
FULL JOIN registered r USING (schema_name, table_name)
