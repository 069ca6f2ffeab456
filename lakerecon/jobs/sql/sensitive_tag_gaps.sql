-- The sensitive source tags that the catalog does not match.
SELECT schema_name, table_name, tag_key, if(c.tag_key IS NULL, 'missing', 'different') AS gap,
    h.tag_value AS source_value,
    CASE WHEN c.tag_key IS NOT NULL THEN coalesce(c.tag_value, '') END AS catalog_value,
    valid_from AS source_since,
    cluster_id NOT IN (SELECT cluster_id FROM current_fetches) AS fetch_failing
FROM tag_history h
JOIN scan_registry USING (schema_name, table_name)
LEFT JOIN catalog_tags c USING (schema_name, table_name, tag_key)
WHERE to_snapshot IS NULL AND lower(tag_key) IN ('pii', 'sensitive')
    AND catalog_value IS DISTINCT FROM source_value
