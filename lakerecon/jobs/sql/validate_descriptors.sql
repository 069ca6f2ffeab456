-- Every failed check of every inventory entry.
WITH listed_columns AS (
    SELECT entry_id, place::INT AS column_no, item.name AS name, item.type AS type
    FROM source_tables, unnest(table_columns) WITH ORDINALITY AS listed (item, place)
), checks (entry_id, problem, column_no, bad_value, passes) AS (
    SELECT entry_id, 'schema_name', 0, schema_name, regexp_full_match(schema_name, '[\w-]+')
    FROM source_tables
    UNION ALL
    SELECT entry_id, 'table_name', 0, table_name, regexp_full_match(table_name, '[\w-]+')
    FROM source_tables
    UNION ALL
    SELECT entry_id, 'location', 0, storage_location,
        regexp_matches(storage_location, '^(s3|s3a|abfss|gs)://')
    FROM source_tables
    UNION ALL
    SELECT entry_id, 'format', 0, table_format, upper(table_format) = 'DELTA'
    FROM source_tables
    UNION ALL
    SELECT entry_id, 'column_name', column_no, name, regexp_full_match(name, '[\w-]+')
    FROM listed_columns
    UNION ALL
    SELECT entry_id, 'column_type', column_no, type, upper(type) IN (
        'STRING', 'INT', 'BIGINT', 'LONG', 'FLOAT', 'DOUBLE', 'BOOLEAN', 'DATE', 'TIMESTAMP',
        'BINARY', 'DECIMAL', 'ARRAY', 'MAP', 'STRUCT'
    )
    FROM listed_columns
)
SELECT DISTINCT entry_id, problem, column_no, bad_value
FROM checks
WHERE passes IS NOT TRUE
