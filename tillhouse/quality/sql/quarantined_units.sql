-- The units that break a quality rule, and the documents without units.
SELECT doc_no, unit_index::INTEGER AS unit_index, id AS order_id, concat_ws(
    ',',
    CASE WHEN coalesce(id, '') = '' THEN 'missing_id' END,
    CASE WHEN coalesce(status, '') NOT IN ('CREATED', 'COMPLETED', 'CANCELLED', 'REFUNDED') THEN 'bad_status' END,
    CASE WHEN created_at IS NULL THEN 'bad_time' END,
    CASE WHEN unit_index IS NULL THEN 'no_units' END,
    CASE WHEN unit_index IS NOT NULL AND total_amount IS NULL THEN 'bad_amount' END,
    CASE WHEN total_amount < 0 THEN 'negative_amount' END,
    CASE WHEN unit_index IS NOT NULL
        AND coalesce(unit.amount.currency_code, '') NOT IN ('USD', 'EUR', 'GBP', 'CAD', 'AUD')
        THEN 'bad_currency' END
) AS reasons
FROM documents
LEFT JOIN (SELECT doc_no, unit_index, unit, total_amount FROM units) USING (doc_no)
WHERE reasons <> ''
