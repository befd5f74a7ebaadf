-- The orders found only in replaced uploads.
SELECT
    record ->> '$.id' AS order_id,
    count(*) AS lost_records,
    max(upload_no) AS last_upload_no,
    arg_max(path, upload_no) AS path
FROM (SELECT upload_no, path, is_held, unnest(records) AS record FROM json_uploads)
WHERE json_type(record, '$.id') = 'VARCHAR' AND order_id <> ''
GROUP BY order_id
HAVING NOT bool_or(is_held)
