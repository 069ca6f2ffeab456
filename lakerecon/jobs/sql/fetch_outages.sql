-- The unbroken runs of failed snapshots.
WITH placed AS (
    SELECT *, lag(fetched_at) OVER feed AS before_at, lead(fetched_at) OVER feed AS after_at,
        count(*) FILTER (status = 'complete') OVER feed AS good_so_far
    FROM (
        SELECT 'topics' AS service, * FROM check_topic_listings
        UNION ALL
        SELECT 'tags', * FROM check_tag_fetches
    )
    WINDOW feed AS (PARTITION BY service, cluster_id ORDER BY snapshot_id)
)
SELECT service, cluster_id, min(snapshot_id) AS first_snapshot,
    first(status ORDER BY snapshot_id) AS first_status,
    first(fetched_at ORDER BY snapshot_id) AS started_at, count(*) AS failed_snapshots,
    first(before_at ORDER BY snapshot_id) AS last_good_at,
    last(after_at ORDER BY snapshot_id) AS recovered_at
FROM placed
WHERE status <> 'complete'
GROUP BY service, cluster_id, good_so_far
