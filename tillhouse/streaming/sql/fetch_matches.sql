-- Each document with the successful fetches of its order within a day after its update.
SELECT DISTINCT
    doc_no,
    response_no,
    order_id,
    (epoch_us(fetched_at) - epoch_us(updated_at)) // 1000000 AS delay_seconds,
    status AS lake_status,
    CASE WHEN json_valid(body) THEN body END ->> '$.status' AS api_status
FROM documents
JOIN api_responses ON order_id = id
WHERE id <> '' AND http_status BETWEEN 200 AND 299
    AND epoch_us(fetched_at) - epoch_us(updated_at) BETWEEN 0 AND 86400000000
