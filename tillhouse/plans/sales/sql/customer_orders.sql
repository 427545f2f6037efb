-- The orders of the default customer.
SELECT * EXCLUDE (order_id, recorded_at) FROM store_orders WHERE customer_id = 42
