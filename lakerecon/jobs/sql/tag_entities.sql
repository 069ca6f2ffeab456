-- The entities of complete fetches, as JSON.
SELECT cluster_id, snapshot_id, page_no, (place - 1)::INT AS pos, entity,
    entity ->> '$.qualifiedName' AS qualified_name
FROM tag_replies
JOIN check_tag_fetches USING (cluster_id, snapshot_id),
    unnest(reply -> '$.data.kafka_topic[*]') WITH ORDINALITY AS listed (entity, place)
WHERE status = 'complete'
