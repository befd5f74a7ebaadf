-- The order ids with several Silver rows.
SELECT
    id AS order_id,
    count(*) AS silver_rows,
    count(*) - 1 AS extra_rows,
    count(DISTINCT doc_no) AS documents,
    count(DISTINCT [status, update_time]) AS versions
FROM units
WHERE id IS NOT NULL AND total_amount IS NOT NULL
GROUP BY id
HAVING count(*) > 1
