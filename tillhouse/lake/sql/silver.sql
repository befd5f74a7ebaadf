-- One row per purchase unit that has an order id and a numeric amount.
SELECT
    id AS order_id,
    nullif(status, '') AS order_status,
    intent,
    created_at,
    updated_at,
    unit.description AS product_name,
    unit.category AS product_category,
    unit.quantity AS quantity,
    unit.payment_method AS payment_method,
    unit.amount.currency_code AS currency,
    total_amount,
    unit_price,
    concat_ws(' ', payer.name.given_name, payer.name.surname) AS payer_name,
    payer.email_address AS payer_email,
    payer.payer_id AS payer_id,
    payer.address.country_code AS country_code,
    status IS NOT DISTINCT FROM 'COMPLETED' AS is_completed,
    status IS NOT DISTINCT FROM 'REFUNDED' AS is_refunded,
    CASE WHEN status = 'COMPLETED' THEN total_amount ELSE 0 END AS revenue
FROM units
WHERE id IS NOT NULL AND total_amount IS NOT NULL
