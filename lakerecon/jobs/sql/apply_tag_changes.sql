-- All tags after a run.
WITH merged AS (
    SELECT schema_name, table_name, tag_key,
        if(action IN ('add', 'update') AND set_ok, new_value, tag_value) AS tag_value
    FROM catalog_tags
    FULL JOIN attempted_tag_changes USING (schema_name, table_name, tag_key)
    WHERE CASE action
        WHEN 'add' THEN set_ok WHEN 'unset' THEN NOT unset_ok WHEN 'forget' THEN false ELSE true
    END
)
SELECT * FROM merged ANTI JOIN removed_tables USING (schema_name, table_name)
