-- The table that each entity of the fetched cluster belongs to.
SELECT cluster_id, snapshot_id, page_no, pos, schema_name,
    regexp_replace(qualified_name, '^[^:]*:[^:]*:', '') AS table_name
FROM tag_entities
JOIN sync_scopes USING (cluster_id)
WHERE qualified_name LIKE '%:%:%' AND split_part(qualified_name, ':', 2) = cluster_id
