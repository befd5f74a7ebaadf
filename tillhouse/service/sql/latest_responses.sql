-- The latest successful response for each id, and why it cannot be used if it cannot.
SELECT *,
    CASE
        WHEN json_type(parsed) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
        WHEN NOT json_exists(parsed, '$.purchase_units') THEN NULL
        WHEN json_type(parsed, '$.purchase_units[0]') IS DISTINCT FROM 'OBJECT' THEN 'bad_units'
        WHEN json_type(parsed, '$.purchase_units[0].amount') <> 'OBJECT' THEN 'bad_units'
    END AS fault
FROM (
    SELECT order_id AS saved_id, body, CASE WHEN json_valid(body) THEN body END AS parsed
    FROM api_responses
    WHERE http_status BETWEEN 200 AND 299
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC, response_no DESC) = 1
)
