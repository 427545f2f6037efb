-- Differences between paid and listed amounts per product and month.
WITH priced AS (
    SELECT product_id, date_trunc('month', order_ts AT TIME ZONE 'UTC')::DATE AS month,
        line_amount - quantity * unit_price AS difference
    FROM order_lines JOIN store_orders USING (order_id) JOIN products USING (product_id)
    WHERE status = 'completed'
)
SELECT product_id, month, count(*) AS line_count, count(*) FILTER (difference > 0) AS lines_above,
    count(*) FILTER (difference < 0) AS lines_below, sum(difference)::DECIMAL(22, 2) AS net_difference
FROM priced
GROUP BY ALL
HAVING bool_or(difference != 0)
