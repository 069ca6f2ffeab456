-- One row per entry of a complete listing.
SELECT cluster_id, snapshot_id, page_no, pos, topic_name, location, phase,
    CASE WHEN formats IS NOT NULL THEN coalesce(array_to_string(formats, ','), '') END
        AS table_formats
FROM topic_entries
