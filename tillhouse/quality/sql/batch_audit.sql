-- Each upload batch's bad documents, and whether they are few enough to publish it.
SELECT audit.*,
    bad_documents * 20 <= audit.documents AS published,
    CASE WHEN published THEN counts.silver_rows ELSE 0 END AS silver_rows
FROM (
    SELECT
        batch_id,
        count(*) AS documents,
        count(*) FILTER (lacks_id) AS missing_ids,
        count(*) FILTER (lacks_status) AS invalid_statuses,
        count(*) FILTER (lacks_id OR lacks_status) AS bad_documents
    FROM (
        SELECT batch_id,
            coalesce(id, '') = '' AS lacks_id,
            coalesce(status, '') NOT IN ('CREATED', 'COMPLETED', 'CANCELLED', 'REFUNDED') AS lacks_status
        FROM bronze_orders
    )
    GROUP BY ALL
) AS audit
JOIN layer_row_counts AS counts USING (batch_id)
