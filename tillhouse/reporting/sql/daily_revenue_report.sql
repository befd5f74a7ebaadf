-- Transactions, revenue and refunded money per date.
SELECT
    transaction_date AS report_date,
    count(*) AS total_transactions,
    sum(amount)::DECIMAL(18, 2) AS total_revenue,
    coalesce(sum(amount) FILTER (transaction_status = 'REFUNDED'), 0)::DECIMAL(18, 2) AS total_refunds,
    coalesce(sum(amount) FILTER (transaction_status = 'COMPLETED'), 0)::DECIMAL(18, 2) AS net_revenue
FROM transactions
GROUP BY ALL
