-- Documents and units received, dropped and kept per upload batch.
SELECT
    batch_id,
    count(DISTINCT doc_no) AS documents,
    count(*) FILTER (unit_index IS NULL) AS documents_without_units,
    count(unit_index) AS units,
    count(unit_index) FILTER (id IS NULL) AS dropped_null_id,
    count(unit_index) FILTER (id IS NOT NULL AND total_amount IS NULL) AS dropped_bad_amount,
    count(total_amount) FILTER (id IS NOT NULL) AS silver_rows
FROM documents
LEFT JOIN (SELECT doc_no, unit_index, total_amount FROM units) USING (doc_no)
GROUP BY ALL
