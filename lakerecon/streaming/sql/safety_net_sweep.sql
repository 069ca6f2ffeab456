-- Who makes each table change when events go first.
SELECT schema_name, table_name, d.action, new_location,
    CASE WHEN r.action = 'add' THEN 'event' WHEN outcome = 'blocked' THEN 'nobody' ELSE 'sweep' END
        AS handled_by,
    if(r.action = 'add', r.triggered_at, NULL) AS triggered_at
FROM diff_tables d
JOIN sync_tables USING (schema_name, table_name)
LEFT JOIN register_on_commit r USING (schema_name, table_name)
WHERE d.action <> 'unchanged'
