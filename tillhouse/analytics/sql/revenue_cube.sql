-- Orders and revenue per currency for every subset of month, category, method and country.
SELECT
    grouping(order_month, product_category, payment_method, country_code)::INTEGER AS rolled_up,
    currency,
    order_month,
    product_category,
    payment_method,
    country_code,
    count(*) AS total_orders,
    count(DISTINCT order_id) AS distinct_orders,
    sum(revenue)::DECIMAL(18, 2) AS total_revenue,
    coalesce(sum(total_amount) FILTER (is_refunded), 0)::DECIMAL(18, 2) AS refunded_amount
FROM (SELECT *, date_trunc('month', created_at)::DATE AS order_month FROM silver)
GROUP BY currency, CUBE (order_month, product_category, payment_method, country_code)
