-- The foreign tags of renamed tables that their new name neither has nor is about to get.
WITH renamed AS (
    SELECT r.schema_name, r.table_name, min(a.table_name) AS renamed_to
    FROM explain_removals r
    JOIN diff_tables d USING (schema_name, table_name)
    JOIN sync_tables a ON a.schema_name = r.schema_name AND a.outcome = 'added'
        AND rtrim(a.location, '/') = rtrim(d.old_location, '/')
    WHERE cause IN ('renamed', 'not_listed')
    GROUP BY ALL
), moved AS (
    SELECT schema_name, renamed_to AS table_name, tag_key, coalesce(tag_value, '') AS tag_value,
        r.table_name AS renamed_from
    FROM renamed r
    JOIN catalog_tags USING (schema_name, table_name)
    ANTI JOIN owned_keys USING (schema_name, table_name, tag_key)
)
SELECT *
FROM moved
ANTI JOIN catalog_tags USING (schema_name, table_name, tag_key)
ANTI JOIN restrict_tags USING (schema_name, table_name, tag_key)
QUALIFY renamed_from = max(renamed_from) OVER (PARTITION BY schema_name, table_name, tag_key)
