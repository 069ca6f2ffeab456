-- The tables that table sync drops.
SELECT schema_name, table_name
FROM diff_tables
WHERE action = 'remove'
