-- Every store's revenue on every day of the trading period, with its running total and weekly mean.
WITH sold AS (
    SELECT store_id, (order_ts AT TIME ZONE 'UTC')::DATE AS day, line_amount
    FROM order_lines JOIN store_orders USING (order_id) JOIN stores USING (store_id)
    WHERE status = 'completed' AND year(day) BETWEEN 2023 AND 2032
), grid AS (
    SELECT store_id, unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM sold))::DATE AS day
    FROM stores
), days AS (
    SELECT store_id, day, coalesce(sum(line_amount), 0)::DECIMAL(22, 2) AS revenue
    FROM grid LEFT JOIN sold USING (store_id, day)
    GROUP BY ALL
), sums AS (
    SELECT *, (sum(revenue) OVER (PARTITION BY store_id ORDER BY day))::DECIMAL(22, 2) AS running_total,
        (sum(revenue) OVER seven * 100)::BIGINT AS cents, count(*) OVER seven AS n
    FROM days
    WINDOW seven AS (PARTITION BY store_id ORDER BY day RANGE INTERVAL 6 DAY PRECEDING)
)
SELECT * EXCLUDE (cents, n),
    (sign(cents) * ((2 * abs(cents) + n) // (2 * n)) * 0.01)::DECIMAL(22, 2) AS moving_average_7_days
FROM sums
