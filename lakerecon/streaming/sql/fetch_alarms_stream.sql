-- The hours in which requests to a service failed.
SELECT service, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
    count(*) AS requests, count(*) FILTER (NOT ok) AS failures,
    count(*) FILTER (NOT ok AND http_status IN (401, 403)) AS denied,
    count(DISTINCT cluster_id) FILTER (NOT ok) AS failing_clusters
FROM (SELECT 'topics' AS service, * FROM topic_pages UNION SELECT 'tags', * FROM tag_pages)
GROUP BY ALL
HAVING failures > 0
