-- One statement that sets and one that removes tag properties, per table that needs it.
WITH items AS (
    SELECT schema_name, table_name, tag_key, if(action = 'unset', 'unset', 'set') AS kind,
        list_transform(
            if(action = 'unset', ['tag.' || tag_key], ['tag.' || tag_key, new_value]),
            lambda text: '''' || replace(replace(text, '\', '\\'), '''', '''''') || ''''
        ) AS quoted
    FROM diff_tags
    WHERE action IN ('add', 'update', 'unset')
)
SELECT schema_name, table_name, kind,
    format(
        'ALTER TABLE `lake`.`{}`.`{}` {} ({})', schema_name, table_name,
        if(kind = 'set', 'SET TBLPROPERTIES', 'UNSET TBLPROPERTIES IF EXISTS'),
        string_agg(array_to_string(quoted, ' = '), ', ' ORDER BY tag_key)
    ) AS statement
FROM items
GROUP BY schema_name, table_name, kind
