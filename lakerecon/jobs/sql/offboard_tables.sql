-- The registrations to drop, with the tags that go with them.
SELECT schema_name, table_name, location,
    format('DROP TABLE IF EXISTS `lake`.`{}`.`{}`', schema_name, table_name) AS statement,
    count(owned) AS owned_tags, count(tag_key) - count(owned) AS foreign_tags
FROM scan_registry
JOIN sync_scopes USING (schema_name)
LEFT JOIN catalog_tags USING (schema_name, table_name)
LEFT JOIN owned_keys USING (schema_name, table_name, tag_key)
WHERE sync_mode IN ('tables', 'tables_and_tags')
GROUP BY ALL
