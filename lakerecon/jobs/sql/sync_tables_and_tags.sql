-- Each desired table of a tables_and_tags scope as a run leaves it.
WITH tag_lines AS (
    SELECT schema_name, table_name,
        string_agg(concat(tag_key, '=', tag_value), ', ' ORDER BY tag_key) AS line
    FROM apply_tag_changes GROUP BY ALL
), key_lines AS (
    SELECT schema_name, table_name, string_agg(tag_key, ',' ORDER BY tag_key) AS line
    FROM next_manifest GROUP BY ALL
)
SELECT schema_name, table_name, action, table_comment AS location,
    g.snapshot_id IS NOT NULL AS tags_checked,
    coalesce(t.line, '') AS tags, coalesce(k.line, '') AS owned_keys
FROM diff_tables
JOIN apply_table_changes USING (schema_name, table_name)
JOIN sync_scopes s USING (schema_name)
LEFT JOIN gate_tag_sync g USING (schema_name, table_name)
LEFT JOIN tag_lines t USING (schema_name, table_name)
LEFT JOIN key_lines k USING (schema_name, table_name)
WHERE s.sync_mode = 'tables_and_tags'
