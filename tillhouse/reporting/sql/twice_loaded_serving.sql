-- The serving tables after a load as of December, and a later one that lacks the payment summary.
SELECT * FROM served_gold WHERE table_name <> 'payment_summary'
UNION ALL BY NAME
SELECT
    'payment_summary' AS table_name,
    unit.payment_method AS group_key,
    count(*) AS total_orders,
    coalesce(sum(total_amount) FILTER (status = 'COMPLETED'), 0)::DECIMAL(18, 2) AS total_revenue,
    (
        sign(sum(total_amount)) * (((abs(sum(total_amount)) * 200)::HUGEINT + count(*)) // (2 * count(*))) * 0.01
    )::DECIMAL(18, 2) AS avg_order_value
FROM units
WHERE id IS NOT NULL AND total_amount IS NOT NULL AND ingested_at < TIMESTAMP '2024-12-01'
    AND coalesce(length(unit.payment_method), 0) <= 100
GROUP BY group_key
