-- The turns to RUNNING among the readings that were not out of date when they arrived.
WITH fresh AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM phase_readings WHERE topic_name IS NOT NULL)
    QUALIFY observed_at = max(observed_at) OVER (
        PARTITION BY cluster_id, topic_name ORDER BY sent_at, reading_id
    )
)
SELECT reading_id, cluster_id, topic_name, observed_at,
    lag(phase) OVER (PARTITION BY cluster_id, topic_name ORDER BY sent_at, reading_id)
        AS previous_phase
FROM fresh
QUALIFY phase = 'RUNNING' AND previous_phase IS DISTINCT FROM 'RUNNING'
