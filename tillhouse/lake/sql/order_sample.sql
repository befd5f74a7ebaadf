-- The first hundred documents to arrive.
SELECT doc_no, id, status, create_time, len(purchase_units)::INTEGER AS unit_count
FROM bronze_orders
ORDER BY doc_no
LIMIT 100
