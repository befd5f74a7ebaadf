-- Orders, spending and refunds per payer and currency.
SELECT
    payer_id,
    currency,
    count(*) AS orders,
    coalesce(sum(amount) FILTER (status = 'COMPLETED'), 0)::DECIMAL(18, 2) AS completed_amount,
    coalesce(sum(amount) FILTER (status = 'REFUNDED'), 0)::DECIMAL(18, 2) AS refunded_amount,
    min(created_at) AS first_order_at,
    max(created_at) AS last_order_at,
    first(payment_method ORDER BY uses DESC, payment_method) AS usual_method
FROM (
    SELECT *, count(payment_method) OVER (PARTITION BY payer_id, currency, payment_method) AS uses
    FROM current_orders
    WHERE payer_id <> ''
)
GROUP BY ALL
