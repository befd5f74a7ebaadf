-- Fetch attempts, failures, retries and recoveries per day.
SELECT
    make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date,
    count(*) AS attempts,
    count(*) FILTER (succeeded) AS successes,
    count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status IS NULL) AS timeouts,
    count(*) FILTER (is_retry) AS retries,
    count(*) FILTER (is_retry AND succeeded) AS recovered
FROM (
    SELECT *, NOT lag(succeeded) OVER (PARTITION BY order_id ORDER BY fetched_at, response_no) AS is_retry
    FROM (SELECT DISTINCT *, coalesce(http_status BETWEEN 200 AND 299, false) AS succeeded FROM api_responses)
)
GROUP BY ALL
