-- The notifications that announce a commit, once each.
SELECT DISTINCT event_id, location, table_format, version,
    version = if(table_format = 'DELTA', 0, 1) AS is_first, event_time
FROM storage_events
JOIN commit_files USING (bucket_uri, object_key)
WHERE event_type = 'created'
