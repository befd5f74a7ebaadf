-- The dashboard's headline figures.
WITH overall AS (SELECT * FROM gold_figures WHERE table_name = 'all'),
leader AS (
    SELECT * FROM category_share WHERE product_category IS NOT NULL ORDER BY revenue_rank, product_category LIMIT 1
)
SELECT
    coalesce((SELECT completed FROM overall), 0) AS total_revenue,
    coalesce((SELECT total_orders FROM overall), 0) AS total_orders,
    (SELECT avg_order_value FROM overall) AS avg_order_value,
    (SELECT product_category FROM leader) AS top_category,
    (SELECT share_pct FROM leader) AS top_category_pct
