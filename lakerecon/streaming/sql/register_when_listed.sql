-- Each table's lowest complete listing that shows it where a first commit came before.
WITH sightings AS (
    SELECT schema_name, topic_name AS table_name, snapshot_id, fetched_at AS listed_at,
        last(location ORDER BY page_no, pos) AS location
    FROM sync_scopes
    JOIN check_topic_listings USING (cluster_id)
    JOIN screen_topics USING (cluster_id, snapshot_id)
    WHERE sync_mode IN ('tables', 'tables_and_tags') AND regexp_full_match(schema_name, '[\w-]+')
        AND reject_reason IS NULL
    GROUP BY ALL
)
SELECT schema_name, table_name, s.location, snapshot_id, event_time AS triggered_at, listed_at,
    if(table_type IS NULL, 'add', 'exists') AS action
FROM sightings s
JOIN scan_commit_events e ON e.location = rtrim(s.location, '/') AND event_time <= listed_at
LEFT JOIN catalog_tables USING (schema_name, table_name)
WHERE e.table_format = 'DELTA' AND version = 0
QUALIFY row_number() OVER (PARTITION BY schema_name, table_name ORDER BY snapshot_id, event_time) = 1
