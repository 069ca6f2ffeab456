-- One raw tag per attribute, with its value as text.
WITH attributes AS (
    SELECT cluster_id, snapshot_id, page_no, pos, (place - 1)::INT AS item_no, table_name,
        item ->> '$.name' AS raw_key, item -> '$.value' AS value, item ->> '$.value' AS text,
        try_cast(text AS DOUBLE) AS number
    FROM scope_tag_entities
    JOIN tag_entities USING (cluster_id, snapshot_id, page_no, pos),
        unnest(entity -> '$.business_metadata[*]') WITH ORDINALITY AS listed (item, place)
)
SELECT cluster_id, snapshot_id, page_no, pos, item_no, table_name, raw_key,
    CASE
        WHEN json_type(value) = 'VARCHAR' OR regexp_full_match(text, '-?\d+') THEN text
        WHEN json_type(value) = 'BOOLEAN' THEN if(text = 'true', 'True', 'False')
        WHEN json_type(value) IN ('ARRAY', 'OBJECT') THEN json_normalize(value)::VARCHAR
        WHEN number = 0 OR (abs(number) >= 1e-3 AND abs(number) < 1e7) THEN number::VARCHAR
        ELSE regexp_replace(
            list_filter(
                list_transform(range(1, 17), lambda places: printf('%.' || places || 'E', number)),
                lambda spelled: spelled::DOUBLE = number
            )[1],
            'E\+?(-?)0*', 'E\1'
        )
    END AS tag_value
FROM attributes
WHERE raw_key <> '' AND text IS NOT NULL
