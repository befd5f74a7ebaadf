-- Sold units against the catalog, and against price times quantity.
SELECT
    listed.product_name,
    count(sold.order_id) AS units,
    count(sold.order_id) FILTER (unit_price IS NULL) AS missing_price,
    count(*) FILTER (unit_price < min_price) AS below_range,
    count(*) FILTER (unit_price > max_price) AS above_range,
    count(*) FILTER (product_category <> category) AS wrong_category,
    count(*) FILTER (unit_price::DECIMAL(38, 2) * quantity <> total_amount) AS total_mismatch
FROM silver AS sold
FULL JOIN product_catalog AS listed ON listed.product_name = sold.product_name
GROUP BY ALL
