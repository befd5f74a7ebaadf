-- Each fetched order against its latest state in the lake.
SELECT
    order_id,
    CASE
        WHEN lake.id IS NULL THEN 'not_in_lake'
        WHEN api_amount IS DISTINCT FROM total_amount OR api_currency IS DISTINCT FROM currency
            THEN 'amount_differs'
        WHEN api_status IS DISTINCT FROM status THEN 'status_differs'
        ELSE 'match'
    END AS outcome,
    api_status,
    status AS lake_status,
    api_amount,
    total_amount AS lake_amount,
    api_currency,
    currency AS lake_currency
FROM fetched_amounts
LEFT JOIN current_orders AS lake ON lake.id = order_id
LEFT JOIN (SELECT doc_no, total_amount FROM units WHERE unit_index = 0) USING (doc_no)
