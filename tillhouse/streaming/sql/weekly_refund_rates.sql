-- Each category's refund rate in the week from every midnight.
SELECT
    window_start,
    product_category,
    count(*) AS total_orders,
    count(*) FILTER (is_refunded) AS total_refunds,
    ((total_refunds * 20000 + total_orders) // (2 * total_orders) * 0.01)::DECIMAL(18, 2) AS refund_rate_pct
FROM (SELECT *, updated_at::DATE - unnest(range(7))::INTEGER AS window_start FROM silver)
WHERE updated_at IS NOT NULL
GROUP BY window_start, product_category
