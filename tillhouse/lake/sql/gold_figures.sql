-- Every figure for every group of the four Gold tables, and for the whole of Silver.
-- Quotients are rounded in whole cents, because dividing decimals would give a double.
SELECT *,
    (sign(gross) * (((abs(gross) * 200)::HUGEINT + total_orders) // (2 * total_orders)) * 0.01)::DECIMAL(18, 2)
        AS avg_order_value,
    ((refunds * 20000 + total_orders) // (2 * total_orders) * 0.01)::DECIMAL(18, 2) AS refund_rate_pct
FROM (
    SELECT
        table_name,
        group_key,
        count(*) AS total_orders,
        sum(total_amount)::DECIMAL(18, 2) AS gross,
        sum(revenue)::DECIMAL(18, 2) AS completed,
        count(*) FILTER (is_refunded) AS refunds
    FROM (
        SELECT *,
            unnest(['daily_revenue', 'category_summary', 'payment_summary', 'country_summary', 'all'])
                AS table_name,
            unnest([created_at::DATE::VARCHAR, product_category, payment_method, country_code, NULL])
                AS group_key
        FROM silver
    )
    GROUP BY ALL
)
