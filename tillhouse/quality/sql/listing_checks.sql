-- What each listed lake lacks.
SELECT * EXCLUDE (missing),
    coalesce(array_to_string(missing, ','), '') AS missing_gold_tables,
    (
        (bronze_files = 0)::INTEGER + (silver_files = 0)::INTEGER + (gold_files = 0)::INTEGER
        + (empty_bronze_files > 0)::INTEGER + len(missing)
    )::INTEGER AS checks_failed,
    least(bronze_files, silver_files, gold_files) > 0 AS may_proceed
FROM (
    SELECT * EXCLUDE (gold_paths), [
        name FOR name IN ['daily_revenue', 'category_summary', 'payment_summary', 'country_summary']
        IF NOT contains(coalesce(gold_paths, ''), name)
    ] AS missing
    FROM (
        SELECT
            listing_id,
            count(*) FILTER (layer = 'bronze') AS bronze_files,
            count(*) FILTER (layer = 'silver') AS silver_files,
            count(*) FILTER (layer = 'gold') AS gold_files,
            count(*) FILTER (layer = 'bronze' AND content_length = 0) AS empty_bronze_files,
            string_agg(path, ' ') FILTER (layer = 'gold') AS gold_paths
        FROM (SELECT DISTINCT listing_id FROM lake_listings)
        LEFT JOIN data_files USING (listing_id)
        GROUP BY ALL
    )
)
