-- The desired tags.
SELECT schema_name, table_name, tag_key, tag_value
FROM gate_tag_sync
JOIN topic_tags USING (cluster_id, snapshot_id, table_name)
