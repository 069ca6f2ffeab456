-- The desired tables whose name is held or has a twin in another case.
WITH known AS (
    SELECT *,
        translate(table_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM (
        SELECT schema_name, table_name FROM build_descriptors
        UNION SELECT schema_name, table_name FROM catalog_tables
    )
)
SELECT d.schema_name, d.table_name, nullif(c.table_type, 'EXTERNAL') AS held_by,
    count(twin.table_name) AS twin_count, min(twin.table_name) AS first_twin
FROM build_descriptors d
LEFT JOIN catalog_tables c USING (schema_name, table_name)
LEFT JOIN known twin ON twin.schema_name = d.schema_name AND twin.folded = lower(d.table_name)
    AND twin.table_name <> d.table_name
GROUP BY ALL
HAVING held_by IS NOT NULL OR twin_count > 0
