-- The noted amounts that the fetched orders do not confirm.
SELECT
    order_id,
    saved_text,
    CASE
        WHEN saved_amount IS NULL OR api_amount IS NULL THEN 'unreadable'
        WHEN saved_currency IS DISTINCT FROM api_currency THEN 'currency_differs'
        WHEN saved_amount <> api_amount THEN 'amount_differs'
    END AS problem,
    saved_amount,
    saved_currency,
    api_amount,
    api_currency
FROM (
    SELECT DISTINCT
        order_id,
        amount AS saved_text,
        regexp_extract(amount, '^\$([^ ]+) [^ ]+$', 1) AS digits,
        CASE WHEN regexp_full_match(digits, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN TRY_CAST(trim(digits) AS DECIMAL(18, 2)) END AS saved_amount,
        CASE WHEN saved_amount IS NOT NULL THEN split_part(amount, ' ', 2) END AS saved_currency
    FROM saved_orders
)
JOIN fetched_amounts USING (order_id)
WHERE problem IS NOT NULL
