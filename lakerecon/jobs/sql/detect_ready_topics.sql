-- The readings at which a topic turned to RUNNING.
SELECT reading_id, cluster_id, topic_name, observed_at,
    lag(phase) OVER topic AS previous_phase, lag(observed_at) OVER topic AS previous_at
FROM (SELECT DISTINCT * FROM phase_readings WHERE topic_name IS NOT NULL)
WINDOW topic AS (PARTITION BY cluster_id, topic_name ORDER BY observed_at, reading_id)
QUALIFY phase = 'RUNNING' AND previous_phase IS DISTINCT FROM 'RUNNING'
