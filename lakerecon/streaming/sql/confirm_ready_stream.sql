-- The desired tables seen running within 15 minutes of a first commit.
SELECT schema_name, table_name, min(event_time) AS committed_at, min(observed_at) AS confirmed_at
FROM table_triggers t
JOIN phase_readings r ON r.cluster_id = t.cluster_id AND r.topic_name = t.table_name
WHERE phase = 'RUNNING' AND observed_at BETWEEN event_time AND event_time + INTERVAL 15 MINUTES
GROUP BY ALL
