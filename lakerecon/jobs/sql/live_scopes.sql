-- The scopes whose tables may be synced, with their current listing.
SELECT cluster_id, schema_name, sync_mode, snapshot_id
FROM sync_scopes
JOIN check_topic_listings USING (cluster_id)
WHERE sync_mode IN ('tables', 'tables_and_tags') AND regexp_full_match(schema_name, '[\w-]+')
    AND is_newest AND status = 'complete'
