-- Each order with the status of its latest update.
WITH changes AS (SELECT DISTINCT ON (order_id) * FROM order_updates ORDER BY changed_at DESC, update_id DESC)
SELECT order_id, customer_id, store_id, order_ts, o.status AS previous_status, ifnull(c.status, o.status) AS status,
    changed_at AS status_changed_at
FROM store_orders o LEFT JOIN changes c USING (order_id)
