-- The desired tables whose first commit was announced.
SELECT schema_name, table_name, location, min(event_time) AS triggered_at,
    if(table_type IS NULL, 'add', 'exists') AS action
FROM table_triggers
LEFT JOIN catalog_tables USING (schema_name, table_name)
GROUP BY ALL
