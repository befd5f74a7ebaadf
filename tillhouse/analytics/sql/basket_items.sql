-- The distinct products of each completed order.
SELECT DISTINCT id, unit.description AS product
FROM (SELECT id, unnest(purchase_units) AS unit FROM current_orders WHERE status = 'COMPLETED')
WHERE unit.description <> ''
