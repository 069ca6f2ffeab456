-- Every object key of any input that is a commit file, with its table and version.
WITH parsed AS (
    SELECT *, regexp_extract(
        object_key, '(?s)^(.+)/(?:_delta_log/(\d{20})|metadata/v(\d+)\.metadata)\.json$',
        ['folder', 'delta', 'iceberg']
    ) AS part
    FROM (
        SELECT bucket_uri, object_key FROM storage_events
        UNION SELECT bucket_uri, object_key FROM storage_objects
        UNION SELECT bucket_uri, object_key FROM metadata_files
    )
)
SELECT bucket_uri, object_key, part.folder AS folder, bucket_uri || '/' || part.folder AS location,
    if(part.delta <> '', 'DELTA', 'ICEBERG') AS table_format,
    try_cast(concat(part.delta, part.iceberg) AS BIGINT) AS version
FROM parsed
WHERE version IS NOT NULL
