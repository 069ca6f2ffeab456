-- The current fields of each readable metadata document.
WITH documents AS (
    SELECT DISTINCT bucket_uri, object_key, try_cast(body AS JSON) AS document FROM metadata_files
), current_schemas AS (
    SELECT bucket_uri, object_key, list_filter(
        json_extract(document, '$.schemas[*]'),
        lambda s: (s ->> 'schema-id') = coalesce(document ->> 'current-schema-id', '0')
    )[1] AS chosen
    FROM documents
)
SELECT bucket_uri, object_key,
    list_transform(json_extract(chosen, '$.fields[*]'), lambda f: {
        id: (f ->> 'id')::BIGINT,
        name: f ->> 'name',
        type: CASE json_type(f, 'type')
            WHEN 'OBJECT' THEN json_normalize(json_extract(f, 'type'))::VARCHAR
            ELSE f ->> 'type'
        END,
        nullable: (f ->> 'required') IS DISTINCT FROM 'true'
    }) AS fields
FROM current_schemas
WHERE json_type(chosen, 'fields') = 'ARRAY'
    AND len(list_filter(fields, lambda f: f.name IS NULL OR f.type IS NULL)) = 0
