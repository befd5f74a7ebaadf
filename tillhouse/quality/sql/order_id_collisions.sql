-- The order ids whose documents have more than one creation instant.
SELECT
    id AS order_id,
    count(DISTINCT created_at) AS orders,
    count(*) AS documents,
    min(created_at) AS first_created_at,
    max(created_at) AS last_created_at
FROM documents
WHERE id <> ''
GROUP BY id
HAVING orders > 1
