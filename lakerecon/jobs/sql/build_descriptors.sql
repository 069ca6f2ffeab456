-- The desired tables.
SELECT schema_name, topic_name AS table_name, schema_name || '.' || topic_name AS full_name,
    cluster_id, location, table_format
FROM live_scopes
JOIN topic_entries USING (cluster_id, snapshot_id)
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY schema_name, topic_name ORDER BY page_no DESC, pos DESC) = 1
