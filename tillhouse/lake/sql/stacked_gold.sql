-- The four Gold tables under one another.
SELECT
    table_name,
    group_key,
    total_orders,
    CASE WHEN table_name = 'daily_revenue' THEN gross ELSE completed END AS total_revenue,
    CASE WHEN table_name = 'daily_revenue' THEN completed END AS net_revenue,
    avg_order_value,
    CASE WHEN table_name = 'daily_revenue' THEN refunds END AS total_refunds,
    CASE WHEN table_name = 'category_summary' THEN refund_rate_pct END AS refund_rate_pct
FROM gold_figures
WHERE table_name <> 'all'
