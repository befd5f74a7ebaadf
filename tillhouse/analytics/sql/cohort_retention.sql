-- The share of each month's new payers who pay in each later month.
SELECT *, ((active_payers * 20000 + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(18, 2) AS retention_pct
FROM (
    SELECT *, first(active_payers) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cohort_size
    FROM (
        SELECT
            cohort_month,
            date_diff('month', cohort_month, created_at::DATE)::INTEGER AS months_since,
            count(DISTINCT payer_id) AS active_payers
        FROM (
            SELECT *, date_trunc('month', min(created_at) OVER (PARTITION BY payer_id))::DATE AS cohort_month
            FROM current_orders
            WHERE status = 'COMPLETED' AND payer_id <> '' AND created_at IS NOT NULL
        )
        GROUP BY ALL
    )
)
