-- The current tags of the registered tables.
SELECT schema_name, table_name, tag_key, coalesce(tag_value, '') AS tag_value
FROM catalog_tags
SEMI JOIN scan_registry USING (schema_name, table_name)
