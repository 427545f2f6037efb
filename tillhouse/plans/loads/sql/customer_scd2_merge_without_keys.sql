-- The archived dimension after merging the extract on 2025-01-01, less the keys of new versions.
WITH due AS (
    SELECT c.*
    FROM customers c LEFT JOIN (FROM archive_dim_customer WHERE is_current) d USING (customer_id)
    GROUP BY ALL
    HAVING bool_and(c.city = d.city AND c.segment = d.segment) IS NOT TRUE
), closing AS (
    SELECT customer_key, due.full_name, due.email
    FROM archive_dim_customer JOIN due USING (customer_id)
    WHERE is_current
)
SELECT customer_key AS stored_key, * EXCLUDE (customer_key)
FROM archive_dim_customer ANTI JOIN closing USING (customer_key)
UNION ALL
SELECT customer_key, customer_id, closing.full_name, closing.email, city, segment, valid_from, DATE '2025-01-01', false
FROM archive_dim_customer JOIN closing USING (customer_key)
UNION ALL
SELECT NULL, * EXCLUDE (signup_date), DATE '2025-01-01', DATE '9999-12-31', true FROM due
