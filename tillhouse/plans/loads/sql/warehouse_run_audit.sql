-- Whole-table counts, revenue and mark after each of four runs.
WITH runs (run_id, run_day) AS (
    VALUES (1, DATE '2025-01-01'), (2, DATE '2025-07-01'), (3, DATE '2026-01-01'), (4, DATE '2026-01-02')
), sold AS (
    SELECT *, (SELECT min(run_id) FROM runs WHERE recorded_at AT TIME ZONE 'UTC' < run_day) AS first_run
    FROM order_lines JOIN store_orders USING (order_id)
    WHERE status = 'completed'
), facts AS (
    SELECT order_line_id, line_amount AS fact_amount
    FROM (
        FROM sold
        WINDOW earlier_runs AS (ORDER BY first_run RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        QUALIFY order_ts > greatest(max(order_ts) OVER earlier_runs, TIMESTAMPTZ '1900-01-01 00:00:00+00')
    ) JOIN customers USING (customer_id) JOIN products USING (product_id) JOIN stores USING (store_id)
    WHERE quantity > 0 AND unit_price >= 0 AND line_amount >= 0
        AND year(order_ts AT TIME ZONE 'UTC') BETWEEN 2023 AND 2032
)
SELECT run_id::BIGINT AS run_id, 'load_fact_sales' AS step_name, 'success' AS status, count(first_run) AS rows_read,
    count(fact_amount) AS rows_loaded, 0::BIGINT AS rows_rejected, sum(fact_amount)::DECIMAL(22, 2) AS fact_revenue,
    greatest(max(order_ts), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS high_water_mark
FROM runs LEFT JOIN (sold LEFT JOIN facts USING (order_line_id)) ON first_run <= run_id
GROUP BY run_id
ORDER BY run_id
