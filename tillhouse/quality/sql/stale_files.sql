-- The Silver and Gold files of any write but their table's latest.
SELECT listing_id, layer, path, table_name, write_id,
    first(write_id) OVER (PARTITION BY listing_id, layer, table_name ORDER BY modified_at DESC, write_id DESC)
        AS live_write_id,
    content_length
FROM (
    SELECT *,
        CASE WHEN contains(path, '/') THEN split_part(path, '/', 1) ELSE '' END AS table_name,
        regexp_extract(split_part(path, '/', -1), '^part-\d{5}-([0-9a-f-]{36})', 1) AS write_id
    FROM data_files
    WHERE layer <> 'bronze'
)
WHERE write_id <> ''
QUALIFY write_id <> live_write_id
