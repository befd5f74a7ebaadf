-- The sold units of the current orders, each with its product and its payer's version, but without their keys.
SELECT id AS order_id, unit_index::INTEGER AS unit_index, nullif(status, '') AS order_status, created_at,
    unit.amount.currency_code AS currency, total_amount,
    nullif(unit.description, '') AS product_name, listed.category AS catalog_category,
    version.payer_id, version_no, version.country_code
FROM units AS sale
LEFT JOIN product_catalog AS listed ON listed.product_name = nullif(unit.description, '')
LEFT JOIN payer_history AS version ON version.payer_id = sale.payer.payer_id
    AND valid_from <= created_at AND (valid_to IS NULL OR valid_to > created_at)
WHERE total_amount IS NOT NULL AND doc_no IN (SELECT doc_no FROM current_orders)
