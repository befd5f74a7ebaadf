-- Each day's completed revenue, by the standing of the documents behind it.
SELECT
    created_at::DATE AS order_date,
    sum(total_amount)::DECIMAL(18, 2) AS reported_revenue,
    coalesce(sum(total_amount) FILTER (is_current), 0)::DECIMAL(18, 2) AS current_revenue,
    coalesce(sum(total_amount) FILTER (id <> '' AND NOT is_current), 0)::DECIMAL(18, 2) AS superseded_revenue,
    coalesce(sum(total_amount) FILTER (id = ''), 0)::DECIMAL(18, 2) AS unidentified_revenue
FROM (SELECT *, doc_no IN (SELECT doc_no FROM current_orders) AS is_current FROM units)
WHERE id IS NOT NULL AND total_amount IS NOT NULL AND status = 'COMPLETED'
GROUP BY ALL
