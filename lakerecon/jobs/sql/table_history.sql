-- When each topic was a table, and where.
WITH listings AS (
    SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY snapshot_id) AS turn
    FROM check_topic_listings WHERE status = 'complete'
), sightings AS (
    SELECT cluster_id, topic_name, turn, last(location ORDER BY page_no, pos) AS location
    FROM screen_topics JOIN listings USING (cluster_id, snapshot_id)
    WHERE reject_reason IS NULL
    GROUP BY ALL
), stretches AS (
    SELECT cluster_id, topic_name, location, min(turn) AS first_turn, max(turn) + 1 AS end_turn
    FROM (
        SELECT *, turn - row_number() OVER (
            PARTITION BY cluster_id, topic_name, location ORDER BY turn
        ) AS stretch
        FROM sightings
    )
    GROUP BY cluster_id, topic_name, location, stretch
)
SELECT s.cluster_id, topic_name, a.snapshot_id AS from_snapshot, b.snapshot_id AS to_snapshot,
    location, a.fetched_at AS valid_from, b.fetched_at AS valid_to,
    if(lag(end_turn) OVER topic = first_turn, 'update', 'add') AS opened_by,
    CASE
        WHEN lead(first_turn) OVER topic = end_turn THEN 'update'
        WHEN b.turn IS NOT NULL THEN 'remove'
    END AS closed_by
FROM stretches s
JOIN listings a ON a.cluster_id = s.cluster_id AND a.turn = first_turn
LEFT JOIN listings b ON b.cluster_id = s.cluster_id AND b.turn = end_turn
WINDOW topic AS (PARTITION BY s.cluster_id, topic_name ORDER BY first_turn)
