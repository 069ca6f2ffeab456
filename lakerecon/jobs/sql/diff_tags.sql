-- The action for every desired, current or owned key of a synced table.
WITH sides AS (
    SELECT schema_name, table_name, tag_key, old_value, tag_value AS new_value, owned
    FROM restrict_tags
    FULL JOIN (
        SELECT schema_name, table_name, tag_key, coalesce(tag_value, '') AS old_value
        FROM catalog_tags
    ) USING (schema_name, table_name, tag_key)
    FULL JOIN owned_keys USING (schema_name, table_name, tag_key)
)
SELECT schema_name, table_name, tag_key,
    CASE
        WHEN old_value = new_value THEN if(owned, 'unchanged', 'adopt')
        WHEN old_value <> new_value THEN 'update'
        WHEN new_value IS NOT NULL THEN 'add'
        WHEN old_value IS NOT NULL THEN if(owned, 'unset', 'preserve')
        ELSE 'forget'
    END AS action,
    old_value, new_value
FROM sides
SEMI JOIN gate_tag_sync USING (schema_name, table_name)
