-- Each constraint of the transactions table that a current order breaks.
SELECT transaction_id, rule[1] AS column_name, rule[2] AS problem
FROM (
    SELECT id AS transaction_id, unnest([
        ('transaction_date', 'missing', created_at IS NULL),
        ('amount', 'missing', amount IS NULL),
        ('transaction_id', 'too_long', length(id) > 50),
        ('transaction_status', 'too_long', length(status) > 50),
        ('payer_email', 'too_long', length(payer.email_address) > 255),
        ('currency_code', 'too_long', length(currency) > 10),
        ('payment_method', 'too_long', length(payment_method) > 50)
    ]) AS rule
    FROM current_orders
)
WHERE rule[3]
