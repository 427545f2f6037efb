-- The next keys for known customers without a current version.
WITH waiting AS (
    SELECT customer_id FROM customers UNION SELECT customer_id FROM customer_updates
    EXCEPT SELECT customer_id FROM archive_dim_customer WHERE is_current
)
SELECT customer_id,
    (SELECT ifnull(max(customer_key), 0) FROM archive_dim_customer) + row_number() OVER (ORDER BY customer_id)
        AS customer_key,
    customer_id IN (SELECT customer_id FROM archive_dim_customer) AS had_history
FROM waiting
