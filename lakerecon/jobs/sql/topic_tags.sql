-- The tags of each topic in each complete fetch: those of its last entity that has any.
SELECT cluster_id, snapshot_id, table_name, tag_key, tag_value
FROM merge_tags
QUALIFY rank() OVER (
    PARTITION BY cluster_id, snapshot_id, table_name ORDER BY page_no DESC, pos DESC
) = 1
