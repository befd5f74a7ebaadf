-- The data files of each folder.
SELECT
    listing_id,
    layer,
    regexp_replace(path, '/?[^/]*$', '') AS folder,
    count(*) AS files,
    sum(content_length)::BIGINT AS total_bytes,
    count(*) FILTER (content_length = 0) AS empty_files,
    max(modified_at) AS last_modified
FROM data_files
GROUP BY ALL
