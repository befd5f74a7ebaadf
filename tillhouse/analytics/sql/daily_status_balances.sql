-- The orders that entered, left and ended the day in each status, for every day on which that status changed.
SELECT
    days.status,
    status_date,
    count(*) FILTER (valid_from::DATE = status_date) AS entered,
    count(*) FILTER (valid_to::DATE = status_date) AS exited,
    count(*) FILTER (valid_to IS NULL OR valid_to::DATE > status_date) AS closing_orders
FROM (SELECT DISTINCT status, unnest([valid_from, valid_to])::DATE AS status_date FROM order_status_history) AS days
JOIN order_status_history AS periods
    ON periods.status IS NOT DISTINCT FROM days.status AND valid_from::DATE <= status_date
GROUP BY ALL
