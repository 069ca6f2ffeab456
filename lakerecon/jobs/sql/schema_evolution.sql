-- The column changes between successive readable versions.
WITH versions AS (
    SELECT location, version, last(fields ORDER BY object_key) AS fields
    FROM readable_documents
    JOIN commit_files USING (bucket_uri, object_key)
    WHERE table_format = 'ICEBERG'
    GROUP BY ALL
), steps AS (
    SELECT *, lag(version) OVER history AS previous_version, lag(fields) OVER history AS old_fields
    FROM versions
    WINDOW history AS (PARTITION BY location ORDER BY version)
    QUALIFY previous_version IS NOT NULL
), pairs AS (
    SELECT location, version, field_id, previous_version,
        list_filter(old_fields, lambda f: f.id = field_id)[1] AS was,
        list_filter(fields, lambda f: f.id = field_id)[1] AS now
    FROM steps,
        unnest(list_distinct(list_transform(old_fields || fields, lambda f: f.id)))
            AS ids (field_id)
)
SELECT location, version, field_id, previous_version,
    CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'dropped' ELSE 'altered' END
        AS change_type,
    was.name AS old_name, now.name AS new_name, was.type AS old_type, now.type AS new_type,
    was.nullable AS old_nullable, now.nullable AS new_nullable
FROM pairs
WHERE was IS DISTINCT FROM now
