-- Each category's monthly revenue, growth and rank.
WITH months AS (
    SELECT product_category, date_trunc('month', created_at)::DATE AS order_month,
        sum(revenue)::DECIMAL(18, 2) AS total_revenue, (sum(revenue) * 100)::HUGEINT AS cents
    FROM silver
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.* EXCLUDE (cents),
    prior.total_revenue AS previous_revenue,
    CASE WHEN prior.cents > 0 THEN (
        sign(this.cents - prior.cents)
        * ((abs(this.cents - prior.cents) * 20000 + prior.cents) // (2 * prior.cents)) * 0.01
    )::DECIMAL(18, 2) END AS growth_pct,
    rank() OVER (PARTITION BY this.order_month ORDER BY this.cents DESC) AS month_rank
FROM months AS this
LEFT JOIN months AS prior
    ON prior.product_category IS NOT DISTINCT FROM this.product_category
    AND prior.order_month = this.order_month - INTERVAL 1 MONTH
