-- The groups of tables that shared locations link.
WITH RECURSIVE placements AS (
    SELECT [schema_name, topic_name] AS member, rtrim(location, '/') AS location
    FROM screen_topics JOIN sync_scopes USING (cluster_id)
    WHERE reject_reason IS NULL
    UNION
    SELECT [schema_name, table_name], rtrim(location, '/')
    FROM scan_registry
    WHERE regexp_matches(location, '^(s3|s3a|abfss|gs)://')
), reached (origin, member) AS (
    SELECT member, member FROM placements
    UNION
    SELECT origin, there.member
    FROM reached JOIN placements here USING (member) JOIN placements there USING (location)
)
SELECT origin[1] AS schema_name, origin[2] AS table_name,
    min(member)[1] AS group_schema, min(member)[2] AS group_table,
    count(DISTINCT member) AS group_size, count(DISTINCT location) AS location_count
FROM reached
JOIN placements USING (member)
GROUP BY origin
