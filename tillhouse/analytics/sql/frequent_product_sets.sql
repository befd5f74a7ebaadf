-- The sets of two to four products that are in at least three baskets and one in 2,000.
WITH RECURSIVE threshold AS (SELECT greatest(3, ceil(count(DISTINCT id) / 2000)) AS baskets FROM basket_items),
common AS (
    SELECT * FROM basket_items QUALIFY count(*) OVER (PARTITION BY product) >= (SELECT baskets FROM threshold)
),
subsets (id, products) AS (
    SELECT id, [product] FROM common
    UNION ALL
    SELECT id, list_append(products, product)
    FROM subsets
    JOIN common USING (id)
    WHERE product > products[-1] AND len(products) < 4
)
SELECT products, len(products)::INTEGER AS set_size, count(*) AS baskets
FROM subsets
WHERE len(products) > 1
GROUP BY products
HAVING count(*) >= (SELECT threshold.baskets FROM threshold)
