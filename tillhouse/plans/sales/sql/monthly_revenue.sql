-- Revenue per UTC month.
SELECT date_trunc('month', order_ts AT TIME ZONE 'UTC')::DATE AS month, sum(line_amount)::DECIMAL(22, 2) AS revenue
FROM order_lines JOIN store_orders USING (order_id)
WHERE status = 'completed'
GROUP BY ALL
ORDER BY ALL
