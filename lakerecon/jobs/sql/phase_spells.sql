-- The unbroken runs of readings with one phase.
WITH marked AS (
    SELECT *, phase IS DISTINCT FROM lag(phase) OVER topic AS starts_spell
    FROM (SELECT DISTINCT * FROM phase_readings WHERE topic_name IS NOT NULL AND phase IS NOT NULL)
    WINDOW topic AS (PARTITION BY cluster_id, topic_name ORDER BY observed_at, reading_id)
), numbered AS (
    SELECT *, count(*) FILTER (starts_spell) OVER topic AS spell_no
    FROM marked
    WINDOW topic AS (PARTITION BY cluster_id, topic_name ORDER BY observed_at, reading_id)
)
SELECT cluster_id, topic_name, spell_no, phase, min(observed_at) AS started_at,
    lead(started_at) OVER (PARTITION BY cluster_id, topic_name ORDER BY spell_no) AS ended_at,
    count(*) AS reading_count,
    (epoch_us(coalesce(ended_at, max(observed_at))) - epoch_us(started_at)) / 1e6
        AS duration_seconds
FROM numbered
GROUP BY cluster_id, topic_name, spell_no, phase
