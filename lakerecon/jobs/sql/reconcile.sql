-- Each scope's status, changes and stored rows after a run.
SELECT s.cluster_id, s.schema_name, sync_mode,
    CASE
        WHEN NOT regexp_full_match(s.schema_name, '[\w-]+') THEN 'invalid_scope'
        WHEN sync_mode <> 'tags' AND s.cluster_id NOT IN (SELECT cluster_id FROM live_scopes)
            THEN 'listing_failed'
        WHEN sync_mode <> 'tables' AND s.cluster_id NOT IN (SELECT cluster_id FROM current_fetches)
            THEN 'tags_skipped'
        ELSE 'ok'
    END AS status,
    added, updated, removed, tags_synced, total_changes,
    (SELECT count(*) FROM apply_table_changes t WHERE t.schema_name = s.schema_name)
        AS tables_after,
    (SELECT count(*) FROM apply_tag_changes t WHERE t.schema_name = s.schema_name) AS tags_after,
    (SELECT count(*) FROM next_manifest t WHERE t.schema_name = s.schema_name) AS owned_after
FROM sync_scopes s
JOIN sync_summary USING (schema_name)
