-- The current columns of each discovered table.
SELECT location, schema_name, table_name, place::INT AS column_no, item.name AS column_name,
    item.type AS column_type, item.nullable AS nullable
FROM discover_tables t
JOIN readable_documents d ON d.bucket_uri = t.bucket_uri AND d.object_key = t.metadata_key,
    unnest(fields) WITH ORDINALITY AS listed (item, place)
