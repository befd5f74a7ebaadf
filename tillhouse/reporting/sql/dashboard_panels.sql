-- The dashboard's three panels under one another.
SELECT 'revenue_trend' AS panel,
    strftime(report_date, '%Y-%m-%d') AS group_key,
    (row_number() OVER (ORDER BY report_date))::INTEGER AS position,
    NULL::BIGINT AS transactions,
    total_revenue AS amount,
    net_revenue
FROM revenue_trend
UNION ALL
SELECT 'payment_methods', payment_method, (row_number() OVER (ORDER BY total_amount DESC, payment_method))::INTEGER,
    transaction_count, total_amount, NULL
FROM method_volumes
UNION ALL
SELECT 'statuses', transaction_status, NULL, "count", total, NULL
FROM status_breakdown
