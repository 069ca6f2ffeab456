-- How many of each table's claims survive a migration.
WITH judged AS (
    SELECT DISTINCT schema_name, table_name, tag_key, c.table_type IS NOT NULL AS table_exists,
        table_exists AND t.tag_key IS NOT NULL AS stays
    FROM import_manifest
    LEFT JOIN catalog_tables c USING (schema_name, table_name)
    LEFT JOIN catalog_tags t USING (schema_name, table_name, tag_key)
)
SELECT schema_name, table_name, table_exists,
    count(*) FILTER (stays) AS kept, count(*) FILTER (NOT stays) AS pruned,
    coalesce(string_agg(tag_key, ',' ORDER BY tag_key) FILTER (stays), '') AS kept_keys
FROM judged
GROUP BY ALL
