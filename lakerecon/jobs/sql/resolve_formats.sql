-- The format under which each entry would be registered.
SELECT cluster_id, snapshot_id, page_no, pos, topic_name, table_format,
    table_format IS NOT DISTINCT FROM 'DELTA' AS supported
FROM topic_entries
