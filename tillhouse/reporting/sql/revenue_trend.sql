-- Daily revenue from 30 days before the morning of New Year's Day 2025.
SELECT report_date, total_revenue, net_revenue
FROM daily_revenue_report
WHERE report_date >= TIMESTAMP '2025-01-01 06:00:00' - INTERVAL 30 DAY
