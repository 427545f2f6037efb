-- The archived dimension with present names and emails.
WITH present AS (
    SELECT DISTINCT ON (customer_id) customer_id, full_name, email
    FROM (FROM customer_updates UNION ALL BY NAME FROM customers)
    ORDER BY changed_at DESC NULLS LAST, update_id DESC
)
SELECT d.* REPLACE (p.full_name AS full_name, p.email AS email),
    p.full_name != d.full_name OR p.email IS DISTINCT FROM d.email AS overwritten
FROM archive_dim_customer d JOIN present p USING (customer_id)
UNION ALL
SELECT *, false FROM archive_dim_customer ANTI JOIN present USING (customer_id)
