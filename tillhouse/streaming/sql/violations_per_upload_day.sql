-- Violations of the quality rules per day of upload.
SELECT
    ingested_at::DATE AS ingest_date,
    count(DISTINCT doc_no) AS documents,
    count(DISTINCT doc_no) FILTER (coalesce(id, '') = '') AS missing_ids,
    count(DISTINCT doc_no) FILTER (coalesce(status, '') NOT IN ('CREATED', 'COMPLETED', 'CANCELLED', 'REFUNDED'))
        AS invalid_statuses,
    count(total_amount) AS silver_rows,
    count(*) FILTER (total_amount < 0) AS negative_amounts,
    count(total_amount) FILTER (coalesce(currency, '') NOT IN ('USD', 'EUR', 'GBP', 'CAD', 'AUD'))
        AS invalid_currencies
FROM documents
LEFT JOIN (
    SELECT doc_no, total_amount, unit.amount.currency_code AS currency FROM units WHERE id IS NOT NULL
) USING (doc_no)
GROUP BY ALL
