-- The objects whose latest record is not a removal.
SELECT bucket_uri, object_key, size_bytes, modified_at
FROM (
    SELECT bucket_uri, object_key, size_bytes, event_time AS modified_at, event_id, event_type
    FROM storage_events
    WHERE event_type IN ('created', 'removed') AND object_key IS NOT NULL
    UNION ALL
    SELECT bucket_uri, object_key, size_bytes, modified_at, NULL, 'listed' FROM storage_objects
)
QUALIFY event_type <> 'removed' AND row_number() OVER (
    PARTITION BY bucket_uri, object_key ORDER BY modified_at DESC, event_id DESC NULLS LAST
) = 1
