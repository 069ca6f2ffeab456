-- All owned keys after a run.
WITH could_set AS (
    SELECT schema_name, table_name FROM gate_tag_sync
    EXCEPT
    SELECT schema_name, table_name FROM attempted_tag_changes
    WHERE action IN ('add', 'update') AND NOT set_ok
)
SELECT schema_name, table_name, tag_key
FROM owned_keys
ANTI JOIN could_set USING (schema_name, table_name)
ANTI JOIN removed_tables USING (schema_name, table_name)
UNION ALL
SELECT schema_name, table_name, tag_key
FROM attempted_tag_changes
SEMI JOIN could_set USING (schema_name, table_name)
WHERE new_value IS NOT NULL OR (action = 'unset' AND NOT unset_ok)
