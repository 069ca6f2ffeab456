-- The time from each table's first commit to its registration.
SELECT schema_name, table_name, count(*) AS first_writes, max(event_time) AS first_commit_at,
    (epoch_us(created_at) - epoch_us(first_commit_at)) / 1e6 AS lag_seconds,
    lag_seconds < 0 AS premature
FROM scan_registry r
JOIN catalog_tables c USING (schema_name, table_name)
JOIN scan_commit_events e ON e.location = rtrim(r.location, '/') AND e.table_format = c.table_format
WHERE is_first
GROUP BY schema_name, table_name, created_at
