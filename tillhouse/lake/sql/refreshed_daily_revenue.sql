-- The daily summary, and what the uploads from December on did to each day.
SELECT daily_revenue.*, change
FROM daily_revenue
JOIN (
    SELECT
        created_at::DATE AS day,
        CASE
            WHEN min(ingested_at) >= TIMESTAMP '2024-12-01' THEN 'new'
            WHEN max(ingested_at) >= TIMESTAMP '2024-12-01' THEN 'restated'
            ELSE 'unchanged'
        END AS change
    FROM units
    WHERE id IS NOT NULL AND total_amount IS NOT NULL
    GROUP BY day
) ON order_date IS NOT DISTINCT FROM day
