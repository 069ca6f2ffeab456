-- Which value each tag had at the source, and when.
WITH fetches AS (
    SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY snapshot_id) AS turn
    FROM check_tag_fetches WHERE status = 'complete'
), stretches AS (
    SELECT cluster_id, table_name, tag_key, tag_value,
        min(turn) AS first_turn, max(turn) + 1 AS end_turn
    FROM (
        SELECT *, turn - row_number() OVER (
            PARTITION BY cluster_id, table_name, tag_key, tag_value ORDER BY turn
        ) AS stretch
        FROM topic_tags JOIN fetches USING (cluster_id, snapshot_id)
    )
    GROUP BY cluster_id, table_name, tag_key, tag_value, stretch
)
SELECT schema_name, table_name, tag_key, a.snapshot_id AS from_snapshot,
    b.snapshot_id AS to_snapshot, tag_value, a.fetched_at AS valid_from, b.fetched_at AS valid_to
FROM stretches s
JOIN sync_scopes USING (cluster_id)
JOIN fetches a ON a.cluster_id = s.cluster_id AND a.turn = first_turn
LEFT JOIN fetches b ON b.cluster_id = s.cluster_id AND b.turn = end_turn
