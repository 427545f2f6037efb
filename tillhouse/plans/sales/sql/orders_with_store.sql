-- The orders of known stores.
SELECT order_id, order_ts, store_name, region FROM store_orders JOIN stores USING (store_id)
