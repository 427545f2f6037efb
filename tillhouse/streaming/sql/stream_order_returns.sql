-- Returns within 720 hours of a completed order.
SELECT DISTINCT update_id, order_id, store_id, order_ts, changed_at AS returned_at,
    ((epoch_us(changed_at) - epoch_us(order_ts)) // 3600000000)::INTEGER AS hours_to_return
FROM order_updates u JOIN store_orders o USING (order_id)
WHERE u.status = 'returned' AND o.status = 'completed' AND changed_at BETWEEN order_ts AND order_ts + INTERVAL 720 HOUR
