-- Each Iceberg table under warehouse/, with its newest metadata file.
WITH listed AS (
    SELECT *, string_split(folder, '/')[2:] AS segments
    FROM commit_files
    SEMI JOIN storage_objects USING (bucket_uri, object_key)
    WHERE table_format = 'ICEBERG' AND folder LIKE 'warehouse/_%'
)
SELECT bucket_uri, location, if(len(segments) = 1, 'default', segments[1]) AS schema_name,
    coalesce(segments[2], segments[1]) AS table_name, max(version) AS version,
    last(object_key ORDER BY version, object_key) AS metadata_key, count(*) AS files
FROM listed
GROUP BY ALL
