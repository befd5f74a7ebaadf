-- The pairs of products that share at least two baskets, with their lift.
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product) AS baskets FROM basket_items)
SELECT
    a.product AS product_a,
    b.product AS product_b,
    count(*) AS baskets_both,
    a.baskets AS baskets_a,
    b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT id) FROM basket_items) / (a.baskets * b.baskets) AS lift
FROM counted AS a
JOIN counted AS b ON b.id = a.id AND b.product > a.product
GROUP BY a.product, b.product, a.baskets, b.baskets
HAVING count(*) >= 2
