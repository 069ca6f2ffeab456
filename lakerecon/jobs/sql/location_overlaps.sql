-- The external tables whose locations are equal or nested after table sync.
WITH placed AS (
    SELECT schema_name, table_name, rtrim(table_comment, '/') AS location
    FROM apply_table_changes
    WHERE table_type = 'EXTERNAL' AND regexp_matches(table_comment, '^(s3|s3a|abfss|gs)://')
), enclosed AS (
    SELECT schema_name, table_name, location[:cut - 1] AS enclosing
    FROM placed, unnest(generate_series(1, length(location))) AS cuts (cut)
    WHERE location[cut] = '/'
), counted AS (
    SELECT *,
        count(*) OVER (PARTITION BY location) - 1 AS same_count,
        (SELECT count(*) FROM enclosed e JOIN placed o ON o.location = e.enclosing
            WHERE e.schema_name = p.schema_name AND e.table_name = p.table_name) AS outer_count,
        (SELECT count(*) FROM enclosed e WHERE e.enclosing = p.location) AS inner_count
    FROM placed p
)
SELECT * FROM counted WHERE same_count + outer_count + inner_count > 0
