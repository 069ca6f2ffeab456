-- Each schema's create and drop statements, in order.
WITH changes AS (
    SELECT *, format('`lake`.`{}`.`{}`', schema_name, table_name) AS target,
        replace(replace(new_location, '\', '\\'), '''', '''''') AS escaped,
        array_to_string(
            list_transform(new_columns, lambda c: '`' || c.name || '` ' || c.type), ', '
        ) AS column_text
    FROM (FROM diff_tables UNION ALL BY NAME FROM inventory_changes)
), statements AS (
    SELECT *, 1 AS step, 'DROP TABLE IF EXISTS ' || target AS statement
    FROM changes WHERE action IN ('update', 'remove')
    UNION ALL
    SELECT *, 2, format(
        'CREATE TABLE IF NOT EXISTS {}{} USING DELTA LOCATION ''{}'' COMMENT ''{}''',
        target, if(len(new_columns) > 0, ' (' || column_text || ')', ''), escaped, escaped
    )
    FROM changes WHERE action IN ('add', 'update')
)
SELECT schema_name,
    row_number() OVER (
        PARTITION BY schema_name ORDER BY action = 'remove', action = 'update', table_name, step
    ) AS statement_no,
    table_name, action, statement
FROM statements
