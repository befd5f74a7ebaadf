-- Status, amount and currency of each fetched order.
SELECT DISTINCT
    saved_id AS order_id,
    status AS api_status,
    CASE WHEN regexp_full_match(amount, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        THEN TRY_CAST(trim(amount) AS DECIMAL(18, 2)) END AS api_amount,
    currency AS api_currency
FROM order_lookup
