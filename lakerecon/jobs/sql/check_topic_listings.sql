-- The status of every topic listing.
SELECT cluster_id, snapshot_id, count(*) AS pages, min(fetched_at) AS fetched_at,
    CASE
        WHEN NOT bool_and(ok) THEN 'request_failed'
        WHEN count(reply) < count(*) THEN 'corrupt'
        WHEN list(page_no::BIGINT ORDER BY page_no) <> range(count(*)) THEN 'gap'
        WHEN last(reply ->> '$.metadata.next' ORDER BY page_no) <> '' THEN 'unfinished'
        ELSE 'complete'
    END AS status,
    snapshot_id = max(snapshot_id) OVER (PARTITION BY cluster_id) AS is_newest
FROM topic_replies
GROUP BY cluster_id, snapshot_id
