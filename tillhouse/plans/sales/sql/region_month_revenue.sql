-- Revenue per region and UTC month.
SELECT region, date_trunc('month', order_ts AT TIME ZONE 'UTC')::DATE AS month,
    sum(line_amount)::DECIMAL(22, 2) AS revenue
FROM order_lines JOIN store_orders USING (order_id) JOIN stores USING (store_id)
WHERE status = 'completed'
GROUP BY ALL
