-- One text line per order.
WITH totals AS (SELECT order_id, sum(line_amount) AS order_total FROM order_lines GROUP BY ALL)
SELECT concat(
    order_id, '|', strftime(order_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'),
    '|', regexp_replace(store_name, '[|\r\n]', ' ', 'g'), '|', regexp_replace(full_name, '[|\r\n]', ' ', 'g'),
    '|', order_total
) AS line
FROM store_orders LEFT JOIN stores USING (store_id) LEFT JOIN customers USING (customer_id)
    LEFT JOIN totals USING (order_id)
