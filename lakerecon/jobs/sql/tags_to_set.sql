-- The tags that must be written.
SELECT schema_name, table_name, tag_key, tag_value FROM restrict_tags
EXCEPT
SELECT schema_name, table_name, tag_key, coalesce(tag_value, '') FROM catalog_tags
