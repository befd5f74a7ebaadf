-- The JSON document for each request to create an order.
SELECT request_no, json_object(
    'intent', 'CAPTURE',
    'purchase_units', [
        json_object('amount', json_object('currency_code', currency, 'value', amount), 'description', description)
    ]
)::VARCHAR AS payload
FROM order_requests
