-- Every purchase unit with its document, and its amounts parsed.
SELECT *,
    CASE WHEN regexp_full_match(total_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        THEN TRY_CAST(trim(total_text) AS DECIMAL(18, 2)) END AS total_amount,
    CASE WHEN regexp_full_match(price_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        THEN TRY_CAST(trim(price_text) AS DECIMAL(18, 2)) END AS unit_price
FROM (
    SELECT *, unit.amount.value AS total_text, unit.amount.breakdown.item_total.value AS price_text
    FROM (
        SELECT * EXCLUDE (purchase_units),
            unnest(purchase_units) AS unit,
            generate_subscripts(purchase_units, 1) - 1 AS unit_index
        FROM documents
    )
)
