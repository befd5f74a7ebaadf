-- Orders, revenue and refunds per day and currency.
SELECT
    created_at::DATE AS order_date,
    count(*) AS total_orders,
    sum(total_amount)::DECIMAL(18, 2) AS total_revenue,
    sum(revenue)::DECIMAL(18, 2) AS net_revenue,
    (
        sign(total_revenue) * (((abs(total_revenue) * 200)::HUGEINT + total_orders) // (2 * total_orders)) * 0.01
    )::DECIMAL(18, 2) AS avg_order_value,
    count(*) FILTER (is_refunded) AS total_refunds,
    currency
FROM silver
GROUP BY order_date, currency
