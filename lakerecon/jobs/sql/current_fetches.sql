-- The newest tag fetch of each cluster, if it is complete.
SELECT cluster_id, snapshot_id
FROM check_tag_fetches
WHERE is_newest AND status = 'complete'
