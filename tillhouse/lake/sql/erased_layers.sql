-- Bronze's documents and Silver's rows without the personal data of payers inactive since July 2024.
WITH judged AS (
    SELECT *, CASE WHEN payer.payer_id <> '' THEN max(ingested_at) OVER (PARTITION BY payer.payer_id)
        ELSE ingested_at END >= TIMESTAMP '2024-07-01' AS stays
    FROM documents
), shown AS (
    SELECT doc_no, id AS order_id,
        CASE WHEN stays THEN payer.payer_id END AS payer_id,
        CASE WHEN stays THEN concat_ws(' ', payer.name.given_name, payer.name.surname) ELSE '' END AS payer_name,
        CASE WHEN stays THEN payer.email_address END AS payer_email,
        payer.address.country_code AS country_code
    FROM judged
)
SELECT 'bronze' AS layer, * EXCLUDE (doc_no), NULL::DECIMAL(18, 2) AS total_amount FROM shown
UNION ALL
SELECT 'silver', * EXCLUDE (doc_no)
FROM shown
JOIN (SELECT doc_no, total_amount FROM units WHERE id IS NOT NULL AND total_amount IS NOT NULL) USING (doc_no)
