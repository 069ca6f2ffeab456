-- The claimed keys of tables that both kinds of manifest manage.
WITH contested AS (
    SELECT * FROM import_manifest
    QUALIFY count(DISTINCT manifest_kind) OVER (PARTITION BY schema_name, table_name) = 2
)
SELECT schema_name, table_name, tag_key, if(count(*) = 2, 'both', min(manifest_kind)) AS claimed_by,
    count(t.tag_key) > 0 AS present
FROM contested
LEFT JOIN catalog_tags t USING (schema_name, table_name, tag_key)
GROUP BY ALL
