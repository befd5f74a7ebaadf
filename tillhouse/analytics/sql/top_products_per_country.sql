-- The five products with the most completed revenue in each country.
SELECT
    country_code,
    (row_number() OVER (PARTITION BY country_code ORDER BY sum(total_amount) DESC, product_name))::INTEGER
        AS position,
    product_name,
    sum(total_amount)::DECIMAL(18, 2) AS total_revenue,
    coalesce(sum(quantity), 0)::BIGINT AS items_sold
FROM silver
WHERE is_completed AND product_name IS NOT NULL
GROUP BY country_code, product_name
QUALIFY position <= 5
