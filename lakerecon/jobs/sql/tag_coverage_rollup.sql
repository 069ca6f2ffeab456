-- Tag coverage per schema, per environment and in total.
SELECT
    CASE grouping(environment_id, schema_name)
        WHEN 0 THEN 'schema' WHEN 1 THEN 'environment' ELSE 'total'
    END AS level,
    environment_id, schema_name,
    count(DISTINCT full_name) AS table_count,
    count(DISTINCT full_name) FILTER (tag_key IS NOT NULL) AS tagged_count,
    count(owned) AS owned_tags, count(tag_key) - count(owned) AS foreign_tags,
    count(DISTINCT tag_key) AS distinct_keys, tagged_count / nullif(table_count, 0) AS coverage
FROM (
    SELECT environment_id, schema_name, [schema_name, table_name] AS full_name, tag_key, owned
    FROM scan_registry
    JOIN sync_scopes USING (schema_name)
    LEFT JOIN catalog_tags USING (schema_name, table_name)
    LEFT JOIN owned_keys USING (schema_name, table_name, tag_key)
)
GROUP BY ROLLUP (environment_id, schema_name)
