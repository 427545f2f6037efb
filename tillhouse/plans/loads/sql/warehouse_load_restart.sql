-- Daily totals after one unbroken load.
SELECT strftime(order_ts AT TIME ZONE 'UTC', '%Y%m%d')::INTEGER AS date_key, count(*) AS fact_rows,
    count(*) AS distinct_lines, count(*) AS distinct_keys, sum(line_amount)::DECIMAL(22, 2) AS revenue
FROM order_lines JOIN store_orders USING (order_id) JOIN customers USING (customer_id) JOIN products USING (product_id)
    JOIN stores USING (store_id)
WHERE status = 'completed' AND quantity > 0 AND unit_price >= 0 AND line_amount >= 0
    AND date_key // 10000 BETWEEN 2023 AND 2032
GROUP BY ALL
