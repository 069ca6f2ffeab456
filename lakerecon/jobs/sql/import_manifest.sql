-- Every key that a manifest of either kind claims.
WITH files AS (
    SELECT schema_name, manifest_kind,
        try_cast(try_cast(manifest_text AS JSON) AS MAP(VARCHAR, VARCHAR[])) AS content
    FROM tag_manifests
    WHERE manifest_kind = 'file'
), key_lists AS (
    SELECT schema_name, table_name, manifest_kind, string_split(manifest_text, ',') AS claimed
    FROM tag_manifests
    WHERE manifest_kind = 'property' AND table_name IS NOT NULL
        AND NOT contains(manifest_text, 'does not have property')
    UNION ALL
    SELECT schema_name, unnest(map_keys(content)), manifest_kind, unnest(map_values(content))
    FROM files
)
SELECT DISTINCT schema_name, table_name, manifest_kind, tag_key,
    (manifest_kind = 'file')
        = (schema_name IN (SELECT schema_name FROM sync_scopes WHERE sync_mode = 'tags')) AS in_use
FROM key_lists, unnest(claimed) AS listed (tag_key)
WHERE tag_key <> ''
