-- The customers who appear in no order.
SELECT customer_id, full_name, signup_date
FROM customers ANTI JOIN store_orders USING (customer_id)
ORDER BY signup_date
