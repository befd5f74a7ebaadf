-- Each document's payer and email address, without surrounding spaces and with ASCII letters in lower case.
SELECT
    doc_no,
    payer.payer_id AS payer_id,
    translate(trim(payer.email_address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS email
FROM bronze_orders
WHERE payer.payer_id <> ''
