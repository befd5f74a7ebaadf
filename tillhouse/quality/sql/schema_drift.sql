-- Every field path and JSON type in the records of the raw files.
WITH RECURSIVE nodes (path, uploaded_at, field_path, value) AS (
    SELECT path, uploaded_at, NULL::VARCHAR, record
    FROM (SELECT path, uploaded_at, unnest(records) AS record FROM json_uploads WHERE is_held)
    WHERE json_type(record) = 'OBJECT'
    UNION ALL
    SELECT
        path,
        uploaded_at,
        unnest(
            [concat_ws('.', field_path, key) FOR key IN json_keys(value)]
            || [field_path || '[]' FOR element IN json_extract(value, '$[*]')]
        ),
        unnest(json_extract(value, '$.*') || json_extract(value, '$[*]'))
    FROM nodes
)
SELECT
    field_path,
    CASE
        WHEN json_type(value) = 'VARCHAR' THEN 'string'
        WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(value))
    END AS json_type,
    count(*) AS occurrences,
    count(DISTINCT path) AS files,
    min(uploaded_at) AS first_seen,
    max(uploaded_at) AS last_seen
FROM nodes
WHERE field_path IS NOT NULL
GROUP BY ALL
