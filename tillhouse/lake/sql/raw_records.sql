-- The records of the files that Bronze holds, and whether each fits the order schema.
SELECT *,
    json_type(record) = 'OBJECT'
    AND list_has_all(['NULL', 'ARRAY'], [json_type(record, '$.purchase_units')])
    AND list_has_all(['NULL', 'BIGINT', 'UBIGINT'], json_type(record, '$.purchase_units[*].quantity'))
    AND list_has_all(
        ['NULL', 'OBJECT'],
        json_type(record, ['$.payer', '$.payer.name', '$.payer.address'])
        || json_type(record, '$.purchase_units[*]')
        || json_type(record, '$.purchase_units[*].amount')
        || json_type(record, '$.purchase_units[*].amount.breakdown')
        || json_type(record, '$.purchase_units[*].amount.breakdown.item_total')
    )
    AND list_has_all(
        ['NULL', 'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'],
        json_type(record, ['$.id', '$.status', '$.intent', '$.create_time', '$.update_time'])
        || json_type(record, ['$.payer.name.given_name', '$.payer.name.surname', '$.payer.email_address'])
        || json_type(record, ['$.payer.payer_id', '$.payer.address.country_code'])
        || json_type(record, '$.purchase_units[*].description')
        || json_type(record, '$.purchase_units[*].category')
        || json_type(record, '$.purchase_units[*].payment_method')
        || json_type(record, '$.purchase_units[*].amount.currency_code')
        || json_type(record, '$.purchase_units[*].amount.value')
        || json_type(record, '$.purchase_units[*].amount.breakdown.item_total.currency_code')
        || json_type(record, '$.purchase_units[*].amount.breakdown.item_total.value')
    ) AS is_usable
FROM (
    SELECT path, shape, (generate_subscripts(records, 1) - 1)::INTEGER AS record_index, unnest(records) AS record
    FROM json_uploads
    WHERE is_held
)
