-- The days on which a category's revenue is over three deviations from its 28 days before.
SELECT
    product_category,
    order_date,
    net_revenue,
    days::INTEGER AS baseline_days,
    (sign(total) * (((abs(total) * 200)::HUGEINT + days) // (2 * days)) * 0.01)::DECIMAL(18, 2) AS baseline_mean,
    (net_revenue - total / days) / deviation AS z_score
FROM (
    SELECT *,
        count(*) OVER baseline AS days,
        sum(net_revenue) OVER baseline AS total,
        nullif(stddev_samp(net_revenue) OVER baseline, 0) AS deviation
    FROM (
        SELECT product_category, created_at::DATE AS order_date, sum(revenue)::DECIMAL(18, 2) AS net_revenue
        FROM silver
        WHERE created_at IS NOT NULL
        GROUP BY ALL
    )
    WINDOW baseline AS (
        PARTITION BY product_category ORDER BY order_date
        RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
WHERE days >= 14 AND abs(z_score) > 3
