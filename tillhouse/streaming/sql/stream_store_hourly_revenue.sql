-- Orders and revenue per store and UTC hour.
SELECT store_id, date_trunc('hour', order_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(DISTINCT order_id) AS orders, sum(line_amount)::DECIMAL(22, 2) AS revenue
FROM order_lines JOIN store_orders USING (order_id)
WHERE status = 'completed'
GROUP BY ALL
