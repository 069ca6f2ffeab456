-- Each schema's statements of a run whose writes all succeed, in order.
WITH bare AS (
    SELECT schema_name, table_name, true AS is_bare
    FROM sync_tables WHERE outcome IN ('added', 'updated')
), keys_after AS (
    SELECT schema_name, table_name, tag_key, is_bare, sync_mode, owned IS NOT NULL AS was_owned,
        if(action = 'unset', NULL, coalesce(new_value, landed_value)) AS value_after,
        if(sync_mode IS NULL, was_owned, new_value IS NOT NULL) AS is_owned
    FROM diff_tags
    FULL JOIN (
        SELECT * EXCLUDE (tag_value), coalesce(tag_value, '') AS landed_value FROM catalog_tags
    ) USING (schema_name, table_name, tag_key)
    FULL JOIN owned_keys USING (schema_name, table_name, tag_key)
    LEFT JOIN bare USING (schema_name, table_name)
    LEFT JOIN gate_tag_sync USING (schema_name, table_name)
), escaped AS (
    SELECT *, format('ALTER TABLE `lake`.`{}`.`{}` SET', schema_name, table_name) AS opening,
        replace(replace(tag_key, '\', '\\'), '''', '''''') AS key_text,
        replace(replace(value_after, '\', '\\'), '''', '''''') AS value_text
    FROM keys_after
), statements AS (
    SELECT DISTINCT schema_name, 1 AS section, 'schema' AS kind, NULL AS table_name,
        format('CREATE SCHEMA IF NOT EXISTS `lake`.`{}`', schema_name) AS statement
    FROM live_scopes
    UNION ALL BY NAME
    SELECT schema_name, 2 AS section, statement_no AS place, 'table' AS kind, table_name, statement
    FROM export_table_script SEMI JOIN live_scopes USING (schema_name)
    UNION ALL BY NAME
    SELECT *, 3 AS section FROM export_tag_script ANTI JOIN bare USING (schema_name, table_name)
    UNION ALL BY NAME
    SELECT schema_name, 3 AS section, 'set' AS kind, table_name,
        format('{} TAGS ({})', opening, string_agg(
            format('''{}'' = ''{}''', key_text, value_text), ', ' ORDER BY tag_key
        )) AS statement
    FROM escaped
    WHERE is_bare AND value_after IS NOT NULL
    GROUP BY schema_name, table_name, opening
    UNION ALL BY NAME
    SELECT schema_name, 3 AS section, 'own' AS kind, table_name,
        format('{} TBLPROPERTIES (''owned_tags'' = ''{}'')', opening, coalesce(
            string_agg(key_text, ',' ORDER BY tag_key) FILTER (is_owned), ''
        )) AS statement
    FROM escaped
    GROUP BY schema_name, table_name, opening, is_bare, sync_mode
    HAVING if(is_bare, bool_or(is_owned), sync_mode <> 'tags' AND bool_or(is_owned <> was_owned))
)
SELECT schema_name,
    row_number() OVER (
        PARTITION BY schema_name ORDER BY section, place, table_name, kind = 'own', kind
    ) AS statement_no,
    kind, table_name, statement
FROM statements
