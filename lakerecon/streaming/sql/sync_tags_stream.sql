-- The owned tags of tags-only scopes after each cluster's highest complete fetch.
WITH applied AS (
    SELECT cluster_id, max(snapshot_id) AS snapshot_id
    FROM check_tag_fetches JOIN sync_scopes USING (cluster_id)
    WHERE status = 'complete' AND sync_mode = 'tags'
    GROUP BY ALL
)
SELECT schema_name, table_name, tag_key, tag_value, snapshot_id
FROM scan_registry
JOIN applied USING (cluster_id)
JOIN topic_tags USING (cluster_id, snapshot_id, table_name)
