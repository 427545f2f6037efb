-- The default store's orders in January 2025.
SELECT count(*) AS order_count
FROM store_orders
WHERE store_id = 3 AND strftime(order_ts AT TIME ZONE 'UTC', '%Y-%m') = '2025-01'
