-- Each desired table with each first Delta commit at its location.
SELECT schema_name, table_name, cluster_id, d.location, event_time
FROM build_descriptors d
JOIN scan_commit_events e ON e.location = rtrim(d.location, '/')
WHERE e.table_format = 'DELTA' AND version = 0
