-- What becomes of each raw key.
SELECT raw_key, tag_key,
    CASE WHEN cleaned = '' THEN 'empty' WHEN tag_key IS NULL THEN 'bad_character' END
        AS drop_reason,
    count(*) AS uses, nullif(count(tag_key) OVER (PARTITION BY tag_key), 0) AS spellings
FROM raw_tags
GROUP BY raw_key, cleaned, tag_key
