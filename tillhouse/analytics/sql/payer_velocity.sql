-- The payer's orders in the hour and the day up to each order.
SELECT
    id AS order_id,
    payer_id,
    created_at,
    count(*) OVER (PARTITION BY payer_id ORDER BY epoch_us(created_at) RANGE 3599999999 PRECEDING) AS orders_1h,
    count(*) OVER (PARTITION BY payer_id ORDER BY epoch_us(created_at) RANGE 86399999999 PRECEDING) AS orders_24h
FROM current_orders
WHERE payer_id <> '' AND created_at IS NOT NULL
