-- Payer accounts linked by chains of shared email addresses.
WITH RECURSIVE uses AS (SELECT DISTINCT payer_id, nullif(email, '') AS email FROM payer_emails),
reached (payer_id, other_id) AS (
    SELECT payer_id, payer_id FROM uses
    UNION
    SELECT reached.payer_id, theirs.payer_id
    FROM reached
    JOIN uses AS ours ON ours.payer_id = reached.other_id
    JOIN uses AS theirs ON theirs.email = ours.email
)
SELECT payer_id, min(other_id) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY ALL
