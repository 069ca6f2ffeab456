-- The synced schemas' registry rows after each cluster's highest complete listing.
WITH scopes AS (
    SELECT cluster_id, schema_name, max(snapshot_id) FILTER (status = 'complete') AS snapshot_id
    FROM sync_scopes LEFT JOIN check_topic_listings USING (cluster_id)
    WHERE sync_mode IN ('tables', 'tables_and_tags') AND regexp_full_match(schema_name, '[\w-]+')
    GROUP BY ALL
), desired AS (
    SELECT schema_name, topic_name AS table_name, last(location ORDER BY page_no, pos) AS location
    FROM scopes JOIN screen_topics USING (cluster_id, snapshot_id)
    WHERE reject_reason IS NULL
    GROUP BY ALL
)
SELECT schema_name, table_name, coalesce(c.table_type, 'EXTERNAL') AS table_type,
    if(c.table_type <> 'EXTERNAL', c.table_comment, coalesce(location, c.table_comment))
        AS table_comment,
    snapshot_id
FROM catalog_tables c
FULL JOIN desired USING (schema_name, table_name)
JOIN scopes USING (schema_name)
WHERE location IS NOT NULL OR snapshot_id IS NULL OR c.table_type <> 'EXTERNAL'
    OR NOT regexp_full_match(table_name, '[\w-]+')
