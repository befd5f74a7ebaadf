-- The status and violations of the twenty quality checks. Silver must be built from the raw orders.
WITH files AS (SELECT shape FROM json_uploads WHERE is_held),
elements AS (SELECT record FROM raw_records WHERE shape = 'array'),
offences (check_name, offends) AS (
    SELECT 'bronze_files', count(*) = 0 FROM files
    UNION ALL SELECT 'bronze_empty', shape = 'empty' FROM files
    UNION ALL SELECT 'bronze_array', shape <> 'array' FROM files
    UNION ALL SELECT 'bronze_fields', NOT list_has_all(json_keys(record), ['id', 'status', 'purchase_units', 'payer'])
        FROM elements
    UNION ALL SELECT 'bronze_ids', coalesce(record ->> '$.id', '') = '' FROM elements
    UNION ALL SELECT 'bronze_status',
        coalesce(record ->> '$.status', '') NOT IN ('CREATED', 'COMPLETED', 'CANCELLED', 'REFUNDED') FROM elements
    UNION ALL SELECT 'silver_columns', false FROM silver
    UNION ALL SELECT 'silver_ids', order_id IS NULL FROM silver
    UNION ALL SELECT 'silver_negative', total_amount < 0 FROM silver
    UNION ALL SELECT 'silver_duplicates', row_number() OVER (PARTITION BY order_id) > 1 FROM silver
    UNION ALL SELECT 'silver_currency', coalesce(currency, '') NOT IN ('USD', 'EUR', 'GBP', 'CAD', 'AUD') FROM silver
    UNION ALL SELECT 'gold_negative', net_revenue < 0 FROM daily_revenue
    UNION ALL SELECT 'gold_orders', total_orders < 1 FROM daily_revenue
    UNION ALL SELECT
        unnest([
            'silver_files', 'silver_rows', 'gold_files',
            'gold_daily_revenue', 'gold_category_summary', 'gold_payment_summary', 'gold_country_summary'
        ]),
        NOT EXISTS (SELECT * FROM silver)
)
SELECT
    check_name,
    CASE WHEN bool_or(offends) THEN 'FAIL' ELSE 'PASS' END AS status,
    count(*) FILTER (offends) AS violations
FROM offences
GROUP BY check_name
