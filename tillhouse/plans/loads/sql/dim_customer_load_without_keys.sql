-- The customer dimension after its first load, less its surrogate key.
SELECT customer_id, full_name, email, city, segment,
    min(least(signup_date, (order_ts AT TIME ZONE 'UTC')::DATE)) AS valid_from,
    DATE '9999-12-31' AS valid_to, true AS is_current
FROM customers LEFT JOIN store_orders USING (customer_id)
GROUP BY ALL
