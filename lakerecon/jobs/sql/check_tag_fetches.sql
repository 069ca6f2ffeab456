-- The status of every tag fetch.
SELECT cluster_id, snapshot_id, count(*) AS pages, min(fetched_at) AS fetched_at,
    CASE
        WHEN NOT bool_and(ok) THEN 'request_failed'
        WHEN count(reply) < count(*) THEN 'corrupt'
        WHEN max(json_array_length(reply, '$.errors')) > 0 THEN 'service_error'
        WHEN list(page_no::BIGINT ORDER BY page_no) <> range(count(*)) THEN 'gap'
        WHEN last(json_array_length(reply, '$.data.kafka_topic') ORDER BY page_no) >= 500
            THEN 'unfinished'
        ELSE 'complete'
    END AS status,
    snapshot_id = max(snapshot_id) OVER (PARTITION BY cluster_id) AS is_newest
FROM tag_replies
GROUP BY cluster_id, snapshot_id
