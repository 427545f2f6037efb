-- Sold lines after a mark of 2025-07-01.
SELECT order_line_id, order_id, order_ts, store_id, customer_id, product_id, quantity, line_amount,
    max(order_ts) OVER () AS next_mark
FROM order_lines JOIN store_orders USING (order_id)
WHERE status = 'completed' AND order_ts > TIMESTAMPTZ '2025-07-01 00:00:00+00'
