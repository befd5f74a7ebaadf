-- The books computed anew for every close, and the groups in which they differ from the close before.
WITH closes AS (
    SELECT DISTINCT date_trunc('month', ingested_at)::DATE AS close_month FROM documents
), known AS (
    SELECT close_month, doc_no, status, created_at, purchase_units[1].amount.currency_code AS currency
    FROM documents
    JOIN closes ON date_trunc('month', ingested_at) <= close_month
    WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY close_month, id ORDER BY updated_at DESC NULLS LAST, doc_no DESC) = 1
), books AS (
    SELECT close_month, date_trunc('month', created_at)::DATE AS order_month, currency,
        count(*) AS orders, sum(amount) AS revenue
    FROM known
    JOIN (SELECT doc_no, sum(total_amount) AS amount FROM units GROUP BY doc_no) USING (doc_no)
    WHERE status = 'COMPLETED' AND amount IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
), figures AS (
    SELECT closes.close_month, account.order_month, account.currency,
        coalesce(orders, 0) AS orders, coalesce(revenue, 0)::DECIMAL(18, 2) AS revenue
    FROM closes
    JOIN (SELECT order_month, currency, min(close_month) AS opened FROM books GROUP BY ALL) AS account
        ON opened <= closes.close_month
    LEFT JOIN books ON books.close_month = closes.close_month AND books.order_month = account.order_month
        AND books.currency IS NOT DISTINCT FROM account.currency
)
SELECT *,
    orders - lag(orders, 1, 0) OVER earlier AS orders_change,
    (revenue - lag(revenue, 1, 0) OVER earlier)::DECIMAL(18, 2) AS revenue_change
FROM figures
WINDOW earlier AS (PARTITION BY order_month, currency ORDER BY close_month)
QUALIFY orders_change <> 0 OR revenue_change <> 0
