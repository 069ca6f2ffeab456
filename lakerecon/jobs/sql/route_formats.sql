-- The desired tables of each kind of target catalog.
WITH offered AS (
    SELECT *,
        if(len(formats) > 0, list_transform(formats, lambda f: upper(f)), ['DELTA']) AS offers,
        if(list_contains(offers, 'DELTA'), 'DELTA', NULL) AS delta,
        if(list_contains(offers, 'ICEBERG'), 'ICEBERG', NULL) AS iceberg
    FROM live_scopes
    JOIN topic_entries USING (cluster_id, snapshot_id)
    WHERE reject_reason IS NULL OR reject_reason = 'bad_format'
), routed AS (
    SELECT 'delta_only' AS target, delta AS taken, * FROM offered
    UNION ALL SELECT 'iceberg_only', iceberg, * FROM offered
    UNION ALL SELECT 'iceberg_first', coalesce(iceberg, delta), * FROM offered
)
SELECT target, schema_name, topic_name AS table_name, taken AS table_format, location
FROM routed
WHERE taken IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY target, schema_name, topic_name ORDER BY page_no DESC, pos DESC
) = 1
