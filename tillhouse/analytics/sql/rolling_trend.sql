-- Every day of each month in which a currency has orders, with running revenue.
WITH sold AS (
    SELECT currency, created_at::DATE AS order_date, count(*) AS orders, sum(revenue) AS revenue
    FROM silver
    WHERE created_at IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT DISTINCT
        currency,
        unnest(generate_series(date_trunc('month', order_date), last_day(order_date), INTERVAL 1 DAY))::DATE AS day
    FROM sold
)
SELECT
    calendar.currency,
    day AS order_date,
    coalesce(orders, 0) AS total_orders,
    coalesce(revenue, 0)::DECIMAL(18, 2) AS net_revenue,
    coalesce(sum(revenue) OVER trailing_week, 0)::DECIMAL(18, 2) AS revenue_7d,
    coalesce(sum(revenue) OVER month_to_date, 0)::DECIMAL(18, 2) AS revenue_month_to_date
FROM calendar
LEFT JOIN sold ON sold.currency IS NOT DISTINCT FROM calendar.currency AND sold.order_date = day
WINDOW
    trailing_week AS (PARTITION BY calendar.currency ORDER BY day RANGE INTERVAL 6 DAY PRECEDING),
    month_to_date AS (PARTITION BY calendar.currency, date_trunc('month', day) ORDER BY day)
