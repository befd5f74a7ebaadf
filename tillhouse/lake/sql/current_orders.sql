-- The latest document of every order, with the order's amount, currency and payment method.
SELECT latest.*,
    amounts.amount,
    payer.payer_id AS payer_id,
    purchase_units[1].amount.currency_code AS currency,
    purchase_units[1].payment_method AS payment_method
FROM (
    SELECT *
    FROM documents
    WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, doc_no DESC) = 1
) AS latest
LEFT JOIN (
    SELECT doc_no, sum(total_amount)::DECIMAL(18, 2) AS amount FROM units GROUP BY doc_no
) AS amounts USING (doc_no)
