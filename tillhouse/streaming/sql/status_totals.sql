-- Current orders and their amount per status and currency.
SELECT status, currency, count(*) AS orders, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS total_amount
FROM current_orders
GROUP BY ALL
