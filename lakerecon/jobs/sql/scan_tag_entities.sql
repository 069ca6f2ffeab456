-- One row per entity of a complete fetch.
SELECT cluster_id, snapshot_id, page_no, pos, qualified_name,
    coalesce(json_array_length(entity, '$.tags'), 0)::INT AS label_count,
    coalesce(json_array_length(entity, '$.business_metadata'), 0)::INT AS attribute_count
FROM tag_entities
