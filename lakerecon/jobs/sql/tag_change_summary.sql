-- How many tags a run sets and removes on each table.
SELECT schema_name, table_name,
    count(*) FILTER (action IN ('add', 'update')) AS tags_set,
    count(*) FILTER (action = 'unset') AS tags_removed,
    CASE
        WHEN tags_set = 0 AND tags_removed = 0 THEN 'tags up to date'
        WHEN tags_removed = 0 THEN format('{} added/updated', tags_set)
        WHEN tags_set = 0 THEN format('{} removed', tags_removed)
        ELSE format('{} added/updated, {} removed', tags_set, tags_removed)
    END AS message
FROM gate_tag_sync
LEFT JOIN diff_tags USING (schema_name, table_name)
GROUP BY schema_name, table_name
