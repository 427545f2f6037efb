-- Revenue per region. The mean is rounded in whole cents, as dividing decimals would give a double.
WITH regions AS (
    SELECT region, count(DISTINCT order_id) AS orders, sum(line_amount) AS revenue, count(*) AS n
    FROM order_lines JOIN store_orders USING (order_id) JOIN stores USING (store_id)
    WHERE status = 'completed'
    GROUP BY ALL
)
SELECT region, orders, revenue::DECIMAL(22, 2) AS revenue,
    (sign(revenue) * (((abs(revenue) * 200)::BIGINT + n) // (2 * n)) * 0.01)::DECIMAL(12, 2) AS avg_line_value
FROM regions
ORDER BY revenue DESC
