-- The completed orders that repeat their payer's previous equal charge within ten minutes.
SELECT
    id AS order_id,
    lag(id) OVER charges AS previous_order_id,
    payer_id,
    currency,
    amount,
    (epoch_us(created_at) - epoch_us(lag(created_at) OVER charges)) // 1000000 AS gap_seconds
FROM current_orders
WHERE status = 'COMPLETED' AND payer_id <> '' AND currency <> '' AND amount > 0 AND created_at IS NOT NULL
WINDOW charges AS (PARTITION BY payer_id, currency, amount ORDER BY created_at, id)
QUALIFY created_at <= lag(created_at) OVER charges + INTERVAL 600 SECOND
