-- The problems in each cluster's configuration.
WITH checked AS (
    SELECT cluster_id, schema_name, sync_mode,
        sync_mode NOT IN ('tables', 'tables_and_tags', 'tags', 'inventory', 'storage')
            AS unknown_mode,
        NOT regexp_full_match(schema_name, '[\w-]+') AS unsafe_schema_name,
        count(*) OVER (PARTITION BY schema_name) > 1 AS shared_schema,
        sync_mode IN ('tables', 'tables_and_tags', 'tags') AND environment_id IS NULL
            AS no_environment,
        sync_mode = 'storage' AND bucket_uri IS NULL AS no_bucket,
        sync_mode IN ('tables', 'tables_and_tags')
            AND cluster_id NOT IN (SELECT cluster_id FROM topic_pages) AS no_topic_pages,
        sync_mode IN ('tables_and_tags', 'tags')
            AND cluster_id NOT IN (SELECT cluster_id FROM tag_pages) AS no_tag_pages
    FROM sync_scopes
)
SELECT cluster_id, schema_name, sync_mode, problem
FROM (
    UNPIVOT checked ON COLUMNS(* EXCLUDE (cluster_id, schema_name, sync_mode))
    INTO NAME problem VALUE fails
)
WHERE fails
UNION
SELECT cluster_id, NULL, NULL, 'not_configured'
FROM (FROM topic_pages UNION ALL FROM tag_pages)
ANTI JOIN sync_scopes USING (cluster_id)
