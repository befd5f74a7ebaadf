-- Documents by upload month and days of delay, with a cumulative share.
SELECT ingest_month, delay_days, documents,
    CASE WHEN delay_days IS NOT NULL THEN ((so_far * 20000 + timed) // (2 * timed) * 0.01)::DECIMAL(18, 2) END
        AS cumulative_pct
FROM (
    SELECT *,
        sum(documents) OVER (PARTITION BY ingest_month, delay_days IS NULL ORDER BY delay_days) AS so_far,
        sum(documents) OVER (PARTITION BY ingest_month, delay_days IS NULL) AS timed
    FROM (
        SELECT
            date_trunc('month', ingested_at)::DATE AS ingest_month,
            (ingested_at::DATE - updated_at::DATE)::INTEGER AS delay_days,
            count(*) AS documents
        FROM documents
        GROUP BY ALL
    )
)
