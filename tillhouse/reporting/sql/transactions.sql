-- The current orders that meet the constraints of the transactions table.
SELECT
    id AS transaction_id,
    created_at::DATE AS transaction_date,
    amount,
    currency AS currency_code,
    status AS transaction_status,
    payment_method,
    payer.email_address AS payer_email,
    NULL::VARCHAR AS merchant_name
FROM current_orders
WHERE id NOT IN (SELECT rejected.transaction_id FROM constraint_violations AS rejected)
