-- The rows and completed revenue of each dataset after a daily run.
SELECT dataset, 'daily-2025-01-31' AS run_id, DATE '2025-01-31' AS run_date, row_count,
    completed_revenue::DECIMAL(18, 2) AS completed_revenue
FROM (
    SELECT 'bronze' AS dataset, count(*) AS row_count, NULL AS completed_revenue FROM bronze_orders
    UNION ALL
    SELECT 'silver', count(*), sum(revenue) FROM silver
    UNION ALL
    SELECT 'gold.' || table_name, count(*), sum(coalesce(net_revenue, total_revenue))
    FROM stacked_gold GROUP BY ALL
    UNION ALL
    SELECT 'serving.' || table_name, count(*), sum(coalesce(net_revenue, total_revenue))
    FROM served_gold GROUP BY ALL
)
