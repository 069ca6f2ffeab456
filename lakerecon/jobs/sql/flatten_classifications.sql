-- One raw tag per label.
SELECT cluster_id, snapshot_id, page_no, pos, (place - 1)::INT AS item_no, table_name,
    item AS raw_key, 'true' AS tag_value
FROM scope_tag_entities
JOIN tag_entities USING (cluster_id, snapshot_id, page_no, pos),
    unnest(entity ->> '$.tags[*]') WITH ORDINALITY AS listed (item, place)
WHERE item <> ''
