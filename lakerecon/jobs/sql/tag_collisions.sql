-- The keys of current fetches on which an attribute overwrote another value.
SELECT cluster_id, snapshot_id, page_no, pos, tag_key, table_name,
    count(*) FILTER (origin = 'label') AS label_count,
    count(*) FILTER (origin = 'attribute') AS attribute_count,
    last(tag_value ORDER BY item_no) FILTER (origin = 'attribute') AS kept_value,
    coalesce((list(tag_value ORDER BY item_no DESC) FILTER (origin = 'attribute'))[2], 'true')
        AS lost_value
FROM raw_tags
JOIN current_fetches USING (cluster_id, snapshot_id)
WHERE tag_key IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1 AND attribute_count > 0
