-- The new manifest entry of each synced table whose keys changed.
WITH old_lists AS (
    SELECT schema_name, table_name, list(tag_key ORDER BY tag_key) AS old_keys
    FROM owned_keys GROUP BY ALL
), new_lists AS (
    SELECT schema_name, table_name, list(tag_key ORDER BY tag_key) AS new_keys
    FROM next_manifest GROUP BY ALL
)
SELECT schema_name, table_name, if(sync_mode = 'tags', 'file', 'property') AS manifest_kind,
    if(
        sync_mode = 'tags',
        to_json(coalesce(new_keys, []))::VARCHAR,
        coalesce(array_to_string(new_keys, ','), '')
    ) AS manifest_text
FROM gate_tag_sync
LEFT JOIN old_lists USING (schema_name, table_name)
LEFT JOIN new_lists USING (schema_name, table_name)
WHERE old_keys IS DISTINCT FROM new_keys
