-- The tags that must be removed.
SELECT schema_name, table_name, tag_key, coalesce(tag_value, '') AS old_value
FROM catalog_tags
SEMI JOIN gate_tag_sync USING (schema_name, table_name)
SEMI JOIN owned_keys USING (schema_name, table_name, tag_key)
ANTI JOIN restrict_tags USING (schema_name, table_name, tag_key)
