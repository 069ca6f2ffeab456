-- The changes that a run makes in each schema.
WITH table_counts AS (
    SELECT s.schema_name,
        count(*) FILTER (action = 'add') AS added,
        count(*) FILTER (action = 'update') AS updated,
        count(*) FILTER (action = 'remove') AS removed
    FROM sync_scopes s
    LEFT JOIN diff_tables USING (schema_name)
    WHERE sync_mode IN ('tables', 'tables_and_tags', 'tags')
    GROUP BY ALL
)
SELECT *,
    (SELECT count(*) FROM diff_tags t
        WHERE t.schema_name = c.schema_name AND action IN ('add', 'update', 'unset')
    ) AS tags_synced,
    added + updated + removed AS total_changes
FROM table_counts c
