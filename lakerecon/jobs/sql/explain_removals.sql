-- Why each table is removed.
WITH removed AS (
    SELECT d.schema_name, d.table_name,
        (SELECT last(reject_reason ORDER BY page_no, pos) FROM screen_topics t
            WHERE t.cluster_id = s.cluster_id AND t.snapshot_id = s.snapshot_id
                AND t.topic_name = d.table_name) AS reason,
        (SELECT min(a.table_name) FROM diff_tables a
            WHERE a.schema_name = d.schema_name AND a.action = 'add'
                AND a.new_location = d.old_location) AS successor,
        (SELECT max(t.snapshot_id) FROM screen_topics t
            WHERE t.cluster_id = s.cluster_id AND t.topic_name = d.table_name
                AND t.reject_reason IS NULL) AS last_eligible_snapshot,
        count(*) OVER (PARTITION BY d.schema_name)
            / (SELECT count(*) FROM scan_registry r WHERE r.schema_name = d.schema_name)
            AS removed_share
    FROM diff_tables d
    JOIN live_scopes s USING (schema_name)
    WHERE d.action = 'remove'
)
SELECT schema_name, table_name,
    coalesce(reason, if(successor IS NULL, 'not_listed', 'renamed')) AS cause,
    if(cause = 'renamed', successor, NULL) AS renamed_to, last_eligible_snapshot, removed_share
FROM removed
