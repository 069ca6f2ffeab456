-- Each synced table's desired tags on one line.
SELECT schema_name, table_name,
    coalesce(string_agg(tag_key || '=' || tag_value, ', ' ORDER BY tag_key), '(no tags)') AS listing
FROM gate_tag_sync
LEFT JOIN restrict_tags USING (schema_name, table_name)
GROUP BY ALL
