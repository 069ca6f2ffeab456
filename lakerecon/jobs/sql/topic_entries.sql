-- The entries of complete listings, with their format list, chosen format and reason for rejection.
SELECT cluster_id, snapshot_id, page_no, (place - 1)::INT AS pos,
    entry ->> '$.spec.display_name' AS topic_name,
    entry ->> '$.spec.storage.table_path' AS location,
    entry ->> '$.status.phase' AS phase,
    (entry -> '$.spec.table_formats')::VARCHAR[] AS formats,
    CASE
        WHEN coalesce(len(formats), 0) = 0 OR list_contains(formats, 'DELTA') THEN 'DELTA'
        ELSE upper(formats[1])
    END AS table_format,
    CASE
        WHEN coalesce(location, '') = '' THEN 'no_location'
        WHEN NOT regexp_matches(location, '^(s3|s3a|abfss|gs)://') THEN 'bad_scheme'
        WHEN NOT regexp_full_match(coalesce(topic_name, ''), '[\w-]+') THEN 'unsafe_name'
        WHEN phase IS DISTINCT FROM 'RUNNING' THEN 'not_running'
        WHEN table_format IS DISTINCT FROM 'DELTA' THEN 'bad_format'
    END AS reject_reason
FROM topic_replies
JOIN check_topic_listings USING (cluster_id, snapshot_id),
    unnest(reply -> '$.data[*]') WITH ORDINALITY AS listed (entry, place)
WHERE status = 'complete'
