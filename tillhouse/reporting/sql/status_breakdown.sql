-- Transactions and money per status.
SELECT transaction_status, count(*) AS count, sum(amount)::DECIMAL(18, 2) AS total
FROM transactions
GROUP BY ALL
