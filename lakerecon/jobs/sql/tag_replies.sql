-- Each distinct tag page, with its body as JSON if that is one whole object.
SELECT DISTINCT cluster_id, snapshot_id, page_no, fetched_at, ok,
    CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body::JSON END AS reply
FROM tag_pages
