-- The locations with listed commit files whose last write no notification announced.
WITH listed AS (
    SELECT DISTINCT location, object_key, modified_at,
        version = if(table_format = 'DELTA', 0, 1) AS is_first,
        NOT EXISTS (
            SELECT * FROM storage_events e
            WHERE e.bucket_uri = o.bucket_uri AND e.object_key = o.object_key
                AND event_type = 'created' AND event_time >= modified_at - INTERVAL 5 SECOND
        ) AS lost
    FROM storage_objects o
    JOIN commit_files USING (bucket_uri, object_key)
    WHERE modified_at >= (SELECT min(event_time) FROM scan_commit_events)
)
SELECT location, count(*) AS listed_commits, count(*) FILTER (lost) AS lost_commits,
    bool_or(lost AND is_first) AS first_commit_lost, max(modified_at) FILTER (lost) AS last_lost_at
FROM listed
GROUP BY location
HAVING lost_commits > 0
