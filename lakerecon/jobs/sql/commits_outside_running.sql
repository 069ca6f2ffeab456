-- The commits at a topic's locations while its latest reading was not RUNNING.
WITH readings AS (
    SELECT cluster_id, topic_name, observed_at, last(phase ORDER BY reading_id) AS phase
    FROM phase_readings WHERE phase IS NOT NULL
    GROUP BY ALL
), topic_commits AS (
    SELECT *
    FROM (SELECT DISTINCT cluster_id, topic_name, rtrim(location, '/') AS location FROM scan_topics)
    JOIN scan_commit_events USING (location)
    WHERE NOT is_first
), phased AS MATERIALIZED (
    SELECT c.cluster_id, c.topic_name, phase, event_time
    FROM topic_commits c
    ASOF JOIN readings r
        ON r.cluster_id = c.cluster_id AND r.topic_name = c.topic_name AND event_time >= observed_at
)
SELECT cluster_id, topic_name, phase, count(*) AS commit_count,
    min(event_time) AS first_at, max(event_time) AS last_at
FROM phased
WHERE phase <> 'RUNNING'
GROUP BY ALL
