-- Each schema's changes in the order in which they are applied.
SELECT schema_name,
    row_number() OVER (
        PARTITION BY schema_name ORDER BY action = 'remove', action = 'update', table_name
    ) AS change_no,
    table_name, action
FROM diff_tables
WHERE action <> 'unchanged'
