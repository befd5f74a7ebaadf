-- Each order's latest state, and when its first document arrived.
SELECT id AS order_id, doc_no, status, payer_id, created_at, updated_at, amount, first_ingested_at
FROM current_orders
JOIN (SELECT id, min(ingested_at) AS first_ingested_at FROM documents GROUP BY id) USING (id)
