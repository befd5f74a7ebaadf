-- The saved order ids that gave no usable order.
SELECT
    order_id AS saved_id,
    CASE WHEN tries IS NULL THEN 'no_response' WHEN latest.saved_id IS NULL THEN 'http_error' ELSE fault END
        AS reason,
    coalesce(tries, 0) AS attempts
FROM saved_orders
LEFT JOIN (SELECT order_id, count(DISTINCT response_no) AS tries FROM api_responses GROUP BY ALL) USING (order_id)
LEFT JOIN latest_responses AS latest ON latest.saved_id = order_id
WHERE reason IS NOT NULL
