-- Every raw record with its origin and, if it is usable, its key fields.
SELECT
    path,
    record_index,
    is_usable,
    usable ->> '$.id' AS id,
    usable ->> '$.status' AS status,
    usable ->> '$.create_time' AS create_time,
    usable ->> '$.payer.payer_id' AS payer_id,
    CASE WHEN json_type(usable, '$.purchase_units') = 'ARRAY'
        THEN json_array_length(usable, '$.purchase_units')::INTEGER END AS unit_count
FROM (SELECT *, CASE WHEN is_usable THEN record END AS usable FROM raw_records)
