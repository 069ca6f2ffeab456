-- Each tag of a tags-only scope's tables after a run.
SELECT schema_name, table_name, tag_key, coalesce(tag_value, '') AS tag_value,
    n.tag_key IS NOT NULL AS owned, (action IN ('add', 'update') AND set_ok) IS TRUE AS written
FROM apply_tag_changes
SEMI JOIN scan_registry USING (schema_name, table_name)
JOIN sync_scopes USING (schema_name)
LEFT JOIN next_manifest n USING (schema_name, table_name, tag_key)
LEFT JOIN attempted_tag_changes USING (schema_name, table_name, tag_key)
WHERE sync_mode = 'tags'
