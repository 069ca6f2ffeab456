-- The newest announced and readable column list of each Iceberg table.
WITH announced AS (
    SELECT location, version, object_key, coalesce(array_to_string(list_transform(
        fields, lambda f: f.name || ' ' || f.type || if(f.nullable, '', ' not null')
    ), ', '), '') AS listed
    FROM storage_events
    JOIN commit_files USING (bucket_uri, object_key)
    JOIN readable_documents USING (bucket_uri, object_key)
    WHERE event_type = 'created' AND table_format = 'ICEBERG'
)
SELECT location, max(version) AS version, last(listed ORDER BY version, object_key) AS column_list,
    count(DISTINCT listed) > 1 AS schema_changed
FROM announced
GROUP BY location
