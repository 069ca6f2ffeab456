-- What the landed export shows otherwise than a first run stored, and what a second makes of it.
WITH sides AS (
    SELECT schema_name, table_name, tag_key, old_value, tag_value AS new_value,
        owned IS NOT NULL AS owned, sync_mode IS NOT NULL AS synced,
        coalesce(set_ok, true) AS set_ok, coalesce(unset_ok, true) AS unset_ok
    FROM restrict_tags
    FULL JOIN (
        SELECT schema_name, table_name, tag_key, coalesce(tag_value, '') AS old_value
        FROM catalog_tags
    ) USING (schema_name, table_name, tag_key)
    FULL JOIN (SELECT *, true AS owned FROM next_manifest) USING (schema_name, table_name, tag_key)
    ANTI JOIN removed_tables USING (schema_name, table_name)
    LEFT JOIN gate_tag_sync USING (schema_name, table_name)
    LEFT JOIN (SELECT DISTINCT * FROM tag_outcomes WHERE attempt_no = 2)
        USING (schema_name, table_name)
), synced_tables AS (
    SELECT schema_name, table_name, NULL AS tag_key, coalesce(table_comment, '') AS text
    FROM apply_table_changes
), items AS (
    SELECT * EXCLUDE (text), text AS stored_value, text AS final_value FROM synced_tables
    UNION ALL BY NAME
    SELECT * EXCLUDE (tag_value), coalesce(tag_value, '') AS stored_value FROM apply_tag_changes
    UNION ALL BY NAME
    SELECT schema_name, table_name, coalesce(table_comment, '') AS exported_value
    FROM catalog_tables
    UNION ALL BY NAME
    SELECT * EXCLUDE (tag_value), coalesce(tag_value, '') AS exported_value FROM catalog_tags
    UNION ALL BY NAME
    SELECT schema_name, table_name, tag_key,
        CASE
            WHEN new_value IS NOT NULL AND set_ok THEN new_value
            WHEN new_value IS NULL AND synced AND owned AND unset_ok THEN NULL
            ELSE old_value
        END AS final_value,
        if(
            NOT synced OR bool_or(
                NOT set_ok AND new_value IS NOT NULL AND new_value IS DISTINCT FROM old_value
            ) OVER (PARTITION BY schema_name, table_name),
            owned,
            new_value IS NOT NULL OR (owned AND old_value IS NOT NULL AND NOT unset_ok)
        ) AS owned_after
    FROM sides
), merged AS (
    SELECT schema_name, table_name, tag_key, max(stored_value) AS stored_value,
        max(exported_value) AS exported_value, max(final_value) AS final_value,
        coalesce(bool_or(owned_after), false) AS owned
    FROM items
    GROUP BY ALL
)
SELECT schema_name, table_name, tag_key,
    CASE
        WHEN exported_value IS NULL THEN 'vanished'
        WHEN stored_value IS NULL THEN 'appeared'
        ELSE 'changed'
    END AS drift,
    stored_value, exported_value, final_value, owned
FROM merged
WHERE stored_value IS DISTINCT FROM exported_value
