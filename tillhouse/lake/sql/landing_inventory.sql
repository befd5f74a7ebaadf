-- Documents, units and distinct order ids per upload month and batch.
SELECT
    strftime(ingested_at, '%Y') AS year,
    strftime(ingested_at, '%m') AS month,
    batch_id,
    count(*) AS documents,
    sum(coalesce(len(purchase_units), 0))::BIGINT AS units,
    count(DISTINCT id) AS distinct_ids
FROM documents
GROUP BY ALL
