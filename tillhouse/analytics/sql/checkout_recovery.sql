-- Each unpaid or cancelled order, with its payer's next completed order within a week.
SELECT
    abandoned.id AS order_id,
    abandoned.payer_id,
    abandoned.status,
    paid.id AS recovered_by,
    (epoch_us(paid.created_at) - epoch_us(abandoned.created_at)) // 1000000 AS wait_seconds
FROM current_orders AS abandoned
LEFT JOIN (SELECT * FROM current_orders WHERE status = 'COMPLETED') AS paid
    ON paid.payer_id = abandoned.payer_id
    AND paid.created_at > abandoned.created_at
    AND paid.created_at <= abandoned.created_at + INTERVAL 168 HOUR
WHERE abandoned.status IN ('CREATED', 'CANCELLED') AND abandoned.payer_id <> ''
    AND abandoned.created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY abandoned.id ORDER BY paid.created_at, paid.id) = 1
