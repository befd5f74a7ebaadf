-- The moves between statuses, with their median and longest duration.
SELECT
    from_status,
    to_status,
    count(*) AS transitions,
    list_sort(list(seconds))[(count(*) + 1) // 2] AS median_seconds,
    max(seconds) AS max_seconds
FROM (
    SELECT
        status AS from_status,
        lead(status) OVER (PARTITION BY order_id ORDER BY period_no) AS to_status,
        (epoch_us(valid_to) - epoch_us(valid_from)) // 1000000 AS seconds
    FROM order_status_history
)
WHERE seconds IS NOT NULL
GROUP BY from_status, to_status
