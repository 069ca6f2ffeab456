-- The foreign tags that a run affects.
SELECT schema_name, table_name, tag_key,
    CASE
        WHEN r.table_name IS NOT NULL THEN 'dropped'
        WHEN action = 'update' THEN 'overwritten'
        WHEN action = 'adopt' THEN 'adopted'
    END AS effect,
    coalesce(tag_value, '') AS old_value, new_value
FROM catalog_tags
ANTI JOIN owned_keys USING (schema_name, table_name, tag_key)
LEFT JOIN diff_tags USING (schema_name, table_name, tag_key)
LEFT JOIN removed_tables r USING (schema_name, table_name)
WHERE effect IS NOT NULL
