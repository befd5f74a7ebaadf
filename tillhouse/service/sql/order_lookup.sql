-- The fetched details of each saved order id.
SELECT
    saved_id,
    parsed ->> '$.id' AS order_id,
    parsed ->> '$.status' AS status,
    parsed ->> '$.purchase_units[0].amount.currency_code' AS currency,
    parsed ->> '$.purchase_units[0].amount.value' AS amount,
    CASE WHEN json_exists(parsed, '$.purchase_units[0].description')
        THEN parsed ->> '$.purchase_units[0].description' ELSE 'N/A' END AS description,
    parsed ->> '$.create_time' AS created_at,
    parsed ->> '$.update_time' AS updated_at,
    body AS raw
FROM saved_orders
JOIN latest_responses ON saved_id = saved_orders.order_id
WHERE fault IS NULL
