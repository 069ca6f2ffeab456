-- What is left for the run after a finished one: held names and refused tag writes.
WITH left_over AS (
    SELECT schema_name,
        (SELECT count(*) FROM sync_tables t
            WHERE t.schema_name = s.schema_name AND outcome = 'blocked') AS blocked,
        (SELECT count(*) FROM attempted_tag_changes t
            WHERE t.schema_name = s.schema_name
                AND if(action = 'unset', NOT unset_ok, action IN ('add', 'update') AND NOT set_ok)
        ) AS refused
    FROM sync_summary s
)
SELECT schema_name, blocked AS added, 0::BIGINT AS updated, 0::BIGINT AS removed,
    refused AS tags_synced, blocked AS total_changes
FROM left_over
