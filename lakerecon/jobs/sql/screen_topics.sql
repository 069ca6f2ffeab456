-- Why an entry may not be registered, if it may not.
SELECT cluster_id, snapshot_id, page_no, pos, topic_name, location, reject_reason
FROM topic_entries
