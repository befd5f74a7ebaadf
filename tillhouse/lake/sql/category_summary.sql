-- Orders, completed revenue and refund rate per product category.
SELECT group_key AS product_category, total_orders, total_revenue, avg_order_value, refund_rate_pct
FROM stacked_gold
WHERE table_name = 'category_summary'
