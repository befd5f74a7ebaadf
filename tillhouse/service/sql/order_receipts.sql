-- The orders that the service created.
SELECT
    request_no,
    CASE WHEN json_exists(answer, '$.id') THEN answer ->> '$.id' ELSE 'N/A' END AS order_id,
    description,
    '$' || amount || ' ' || currency AS amount,
    CASE WHEN json_exists(answer, '$.status') THEN answer ->> '$.status' ELSE 'N/A' END AS status
FROM (SELECT *, CASE WHEN json_valid(reply) THEN reply END AS answer FROM order_requests)
WHERE http_status BETWEEN 200 AND 299 AND json_type(answer) = 'OBJECT'
