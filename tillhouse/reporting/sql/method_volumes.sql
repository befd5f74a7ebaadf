-- Transactions and money per payment method.
SELECT payment_method, count(*) AS transaction_count, sum(amount)::DECIMAL(18, 2) AS total_amount
FROM transactions
WHERE payment_method IS NOT NULL
GROUP BY ALL
