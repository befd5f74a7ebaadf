-- Each order's periods of unchanged status.
SELECT
    id AS order_id,
    period_no::INTEGER AS period_no,
    status,
    min(updated_at) AS valid_from,
    lead(min(updated_at)) OVER (PARTITION BY id ORDER BY period_no) AS valid_to,
    count(*) AS documents
FROM (
    SELECT *, sum(opens_period::INTEGER) OVER (PARTITION BY id ORDER BY updated_at, doc_no) AS period_no
    FROM (
        SELECT id, status, updated_at, doc_no,
            row_number() OVER in_order = 1 OR status IS DISTINCT FROM lag(status) OVER in_order AS opens_period
        FROM documents
        WHERE id <> '' AND updated_at IS NOT NULL
        WINDOW in_order AS (PARTITION BY id ORDER BY updated_at, doc_no)
    )
)
GROUP BY id, period_no, status
