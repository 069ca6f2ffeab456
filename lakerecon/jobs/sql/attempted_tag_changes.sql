-- The tag changes, with whether the first attempt can set and remove their table's tags.
SELECT d.*, coalesce(o.set_ok, true) AS set_ok, coalesce(o.unset_ok, true) AS unset_ok
FROM diff_tags d
LEFT JOIN (SELECT DISTINCT * FROM tag_outcomes WHERE attempt_no = 1) o
    USING (schema_name, table_name)
