-- Daily revenue in US dollars, with each sale at the latest usable quote up to its day.
SELECT order_date,
    count(*) AS total_orders,
    count(*) FILTER (rate IS NULL) AS unconverted_orders,
    round(coalesce(sum(total_amount::DECIMAL(28, 2) * rate), 0), 2)::DECIMAL(18, 2) AS total_revenue,
    round(coalesce(sum(revenue::DECIMAL(28, 2) * rate), 0), 2)::DECIMAL(18, 2) AS net_revenue
FROM (
    SELECT created_at::DATE AS order_date, total_amount, revenue,
        CASE WHEN currency = 'USD' THEN 1 ELSE (
            SELECT usd_rate
            FROM exchange_rates AS quote
            WHERE usd_rate > 0 AND quote.currency = sale.currency AND rate_date <= sale.created_at::DATE
            ORDER BY rate_date DESC, rate_no DESC
            LIMIT 1
        ) END AS rate
    FROM silver AS sale
)
GROUP BY ALL
