-- Every saved entry, and whether the lookup finds its order.
SELECT *, EXISTS (SELECT 1 FROM order_lookup WHERE saved_id = saved.order_id) AS is_fetched
FROM saved_orders AS saved
