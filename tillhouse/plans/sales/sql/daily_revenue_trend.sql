-- Daily revenue with its running total and seven-row mean.
WITH days AS (
    SELECT (order_ts AT TIME ZONE 'UTC')::DATE AS day, sum(line_amount)::DECIMAL(22, 2) AS revenue
    FROM order_lines JOIN store_orders USING (order_id)
    WHERE status = 'completed'
    GROUP BY ALL
), sums AS (
    SELECT *, (sum(revenue) OVER (ORDER BY day))::DECIMAL(22, 2) AS running_total,
        (sum(revenue) OVER seven * 100)::BIGINT AS cents, count(*) OVER seven AS n
    FROM days
    WINDOW seven AS (ORDER BY day ROWS 6 PRECEDING)
)
SELECT * EXCLUDE (cents, n),
    (sign(cents) * ((2 * abs(cents) + n) // (2 * n)) * 0.01)::DECIMAL(22, 2) AS moving_average_7_rows
FROM sums
ORDER BY ALL
