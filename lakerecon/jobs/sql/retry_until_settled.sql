-- Tag sync replayed attempt by attempt, until no table has anything left to write.
WITH RECURSIVE attempts (schema_name, table_name, attempt_no, to_set, to_unset) AS (
    SELECT schema_name, table_name, 1, tags_set, tags_removed FROM tag_change_summary
    UNION ALL
    SELECT schema_name, table_name, attempt_no + 1,
        if(NOT set_ok, to_set, 0), if(NOT unset_ok, to_unset, 0)
    FROM attempts
    LEFT JOIN (SELECT DISTINCT * FROM tag_outcomes) USING (schema_name, table_name, attempt_no)
    WHERE to_set + to_unset > 0
)
SELECT schema_name, table_name, (max(attempt_no) - 1)::INT AS rounds,
    sum(to_set + to_unset)::BIGINT AS changes_tried,
    sum(if(attempt_no > 1, sign(to_set) + sign(to_unset), 0))::BIGINT AS failed_writes,
    (SELECT count(*) FROM diff_tags t
        WHERE t.schema_name = a.schema_name AND t.table_name = a.table_name
            AND (new_value IS NOT NULL OR action = 'preserve')) AS tags_after
FROM attempts a
GROUP BY schema_name, table_name
