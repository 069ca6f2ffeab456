-- The Iceberg tables with commits since their last refresh.
SELECT schema_name, table_name, count(DISTINCT version) AS versions_behind,
    max(version) AS newest_version, min(event_time) AS stale_since,
    format('REFRESH TABLE `lake`.`{}`.`{}`', schema_name, table_name) AS statement
FROM scan_registry r
JOIN catalog_tables c USING (schema_name, table_name)
JOIN scan_commit_events e ON e.location = rtrim(r.location, '/')
WHERE c.table_format = 'ICEBERG' AND e.table_format = 'ICEBERG'
    AND event_time > coalesce(altered_at, created_at)
GROUP BY schema_name, table_name
