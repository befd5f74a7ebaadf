-- The size and shape of each raw file.
SELECT
    path,
    strlen(content) AS size_bytes,
    shape,
    CASE WHEN shape = 'array' THEN len(records) END AS records,
    CASE WHEN shape = 'array' THEN 'PASS' ELSE 'FAIL' END AS status
FROM json_uploads
WHERE is_held
