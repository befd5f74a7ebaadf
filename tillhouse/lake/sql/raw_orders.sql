-- The usable records of the raw files, in the columns of an order document.
SELECT NULL::TIMESTAMPTZ AS ingested_at, unnest(from_json(record, '{
    "id": "VARCHAR", "status": "VARCHAR", "intent": "VARCHAR", "create_time": "VARCHAR", "update_time": "VARCHAR",
    "purchase_units": [{
        "description": "VARCHAR", "category": "VARCHAR", "quantity": "BIGINT", "payment_method": "VARCHAR",
        "amount": {
            "currency_code": "VARCHAR", "value": "VARCHAR", "breakdown": {"item_total": {"value": "VARCHAR"}}
        }
    }],
    "payer": {
        "name": {"given_name": "VARCHAR", "surname": "VARCHAR"},
        "email_address": "VARCHAR", "payer_id": "VARCHAR", "address": {"country_code": "VARCHAR"}
    }
}'))
FROM raw_records
WHERE is_usable
