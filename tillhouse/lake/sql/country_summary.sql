-- Orders and completed revenue per payer country.
SELECT group_key AS country_code, total_orders, total_revenue, avg_order_value
FROM stacked_gold
WHERE table_name = 'country_summary'
