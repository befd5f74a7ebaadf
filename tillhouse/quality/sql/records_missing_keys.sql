-- The array elements that lack a required key.
SELECT path, record_index, array_to_string(
    [key FOR key IN ['id', 'status', 'purchase_units', 'payer'] IF NOT list_contains(json_keys(record), key)], ','
) AS missing_fields
FROM raw_records
WHERE shape = 'array' AND missing_fields <> ''
