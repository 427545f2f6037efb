-- Revenue with each line repeated once per line of its order, beside the plain sums.
WITH lines AS (SELECT *, count(*) OVER (PARTITION BY order_id) AS siblings FROM order_lines)
SELECT sum(line_amount * siblings)::DECIMAL(32, 2) AS looks_like_revenue,
    sum(line_amount)::DECIMAL(22, 2) AS all_status_revenue,
    (sum(line_amount) FILTER (status = 'completed'))::DECIMAL(22, 2) AS real_revenue
FROM lines JOIN store_orders USING (order_id)
