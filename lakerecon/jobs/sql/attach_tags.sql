-- Each desired table with its tags as a JSON object.
SELECT schema_name, table_name, location, snapshot_id IS NOT NULL AS tags_known,
    count(tag_key) AS tag_count,
    concat(
        '{', string_agg(to_json(tag_key) || ':' || to_json(tag_value), ',' ORDER BY tag_key), '}'
    ) AS tags_json
FROM build_descriptors
LEFT JOIN gate_tag_sync USING (schema_name, table_name)
LEFT JOIN restrict_tags USING (schema_name, table_name)
GROUP BY ALL
