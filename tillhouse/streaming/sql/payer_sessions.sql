-- Each payer's runs of orders without a gap of over 30 minutes.
SELECT payer_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS orders
FROM (
    SELECT *,
        count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY payer_id ORDER BY created_at, id) AS session
    FROM (
        SELECT *, created_at - lag(created_at) OVER (PARTITION BY payer_id ORDER BY created_at, id) AS gap
        FROM (SELECT DISTINCT payer.payer_id AS payer_id, id, created_at FROM documents)
        WHERE id <> '' AND payer_id <> '' AND created_at IS NOT NULL
    )
)
GROUP BY payer_id, session
