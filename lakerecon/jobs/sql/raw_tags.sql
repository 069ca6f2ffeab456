-- All labels and attributes, with their cleaned key if it is valid.
SELECT *,
    trim(regexp_replace(raw_key, '[-.,=/:'';()`\p{Z}\x09-\x0d\x1c-\x1f\x85]+', '_', 'g'), '_')
        AS cleaned,
    CASE WHEN regexp_full_match(cleaned, '\w+') THEN cleaned END AS tag_key
FROM (
    SELECT *, 'label' AS origin FROM flatten_classifications
    UNION ALL
    SELECT *, 'attribute' FROM flatten_business_metadata
)
