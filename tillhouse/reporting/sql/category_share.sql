-- Each category's share of completed revenue, and its rank.
SELECT
    product_category,
    total_revenue,
    (sign(part * whole) * ((abs(part) * 20000 + abs(whole)) // nullif(2 * abs(whole), 0)) * 0.01)::DECIMAL(18, 2)
        AS share_pct,
    rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank
FROM (SELECT *, (total_revenue * 100)::HUGEINT AS part, sum(part) OVER () AS whole FROM category_summary)
