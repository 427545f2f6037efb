-- The hundred most valuable completed orders.
WITH totals AS (
    SELECT order_id, customer_id, store_id, order_ts,
        count(*) AS line_count, sum(line_amount)::DECIMAL(22, 2) AS order_total
    FROM order_lines JOIN store_orders USING (order_id)
    WHERE status = 'completed'
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY order_total DESC, order_id))::INTEGER AS order_rank, *
FROM totals
QUALIFY order_rank <= 100
ORDER BY order_rank
