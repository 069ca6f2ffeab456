-- The Iceberg commits of each location in each five-minute window.
SELECT location, to_timestamp(floor(epoch(event_time) / 300) * 300) AS window_start,
    count(*) AS commit_count, max(version) AS newest_version
FROM scan_commit_events
WHERE table_format = 'ICEBERG'
GROUP BY ALL
