-- Orders, revenue and refunds per day.
SELECT TRY_CAST(group_key AS DATE) AS order_date,
    total_orders, total_revenue, net_revenue, avg_order_value, total_refunds
FROM stacked_gold
WHERE table_name = 'daily_revenue'
