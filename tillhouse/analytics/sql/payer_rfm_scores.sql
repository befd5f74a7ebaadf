-- Each paying customer's recency, frequency and spending, scored from 1 to 5.
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT
        payer_id,
        (DATE '2025-01-01' - max(created_at)::DATE)::INTEGER AS recency_days,
        count(*) AS frequency,
        sum(amount)::DECIMAL(18, 2) AS monetary
    FROM current_orders
    WHERE status = 'COMPLETED' AND payer_id <> '' AND amount IS NOT NULL AND created_at < TIMESTAMP '2025-01-01'
    GROUP BY payer_id
)
