-- Orders and completed revenue per payment method.
SELECT group_key AS payment_method, total_orders, total_revenue, avg_order_value
FROM stacked_gold
WHERE table_name = 'payment_summary'
