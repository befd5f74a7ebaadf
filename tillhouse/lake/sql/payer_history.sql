-- Each payer's periods of unchanged email address and country.
SELECT
    payer_id,
    version_no::INTEGER AS version_no,
    email,
    country_code,
    min(created_at) AS valid_from,
    lead(min(created_at)) OVER (PARTITION BY payer_id ORDER BY version_no) AS valid_to,
    count(*) AS orders
FROM (
    SELECT *, sum(opens_version::INTEGER) OVER (PARTITION BY payer_id ORDER BY created_at, id) AS version_no
    FROM (
        SELECT payer_id, id, created_at, email, payer.address.country_code AS country_code,
            [email, country_code] IS DISTINCT FROM lag([email, country_code]) OVER in_order AS opens_version
        FROM current_orders
        JOIN payer_emails USING (doc_no, payer_id)
        WHERE created_at IS NOT NULL AND email <> '' AND payer.address.country_code <> ''
        WINDOW in_order AS (PARTITION BY payer_id ORDER BY created_at, id)
    )
)
GROUP BY payer_id, version_no, email, country_code
