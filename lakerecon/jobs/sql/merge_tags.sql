-- One value per entity and cleaned key.
SELECT cluster_id, snapshot_id, page_no, pos, tag_key, table_name, tag_value, origin
FROM raw_tags
WHERE tag_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cluster_id, snapshot_id, page_no, pos, tag_key
    ORDER BY origin = 'label', item_no DESC
) = 1
