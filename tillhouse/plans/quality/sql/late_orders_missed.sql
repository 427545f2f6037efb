-- Orders at or before the latest time of sale among those recorded on earlier days.
WITH sales AS (
    SELECT order_id, store_id, order_ts, recorded_at, count(*) AS line_count,
        sum(line_amount)::DECIMAL(22, 2) AS lost_revenue
    FROM order_lines JOIN store_orders USING (order_id)
    WHERE status = 'completed'
    GROUP BY ALL
)
SELECT order_id, store_id, order_ts, recorded_at,
    greatest(max(order_ts) OVER earlier_days, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS mark, line_count, lost_revenue
FROM sales
WINDOW earlier_days AS (
    ORDER BY (recorded_at AT TIME ZONE 'UTC')::DATE RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY order_ts <= mark
