-- Sales per day, store and category after three runs that look a week behind the mark.
WITH runs AS (
    SELECT unnest([DATE '2025-11-01', DATE '2025-11-30', DATE '2026-01-01']) AS run_day
), sold AS (
    SELECT *, (order_ts AT TIME ZONE 'UTC')::DATE AS day,
        (SELECT min(run_day) FROM runs WHERE recorded_at AT TIME ZONE 'UTC' < run_day) AS loaded_on
    FROM order_lines JOIN store_orders USING (order_id)
    WHERE status = 'completed'
), marked AS (
    SELECT *, greatest(max(order_ts) OVER earlier_runs, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS mark
    FROM sold
    WHERE loaded_on IS NOT NULL
    WINDOW earlier_runs AS (ORDER BY loaded_on RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
), facts AS (
    SELECT *, max(loaded_on) OVER (PARTITION BY day) AS refreshed_on
    FROM marked JOIN customers USING (customer_id) JOIN products USING (product_id) JOIN stores USING (store_id)
    WHERE order_ts > mark - INTERVAL 168 HOUR
        AND quantity > 0 AND unit_price >= 0 AND line_amount >= 0 AND year(day) BETWEEN 2023 AND 2032
)
SELECT day, store_id, store_name, category, sum(quantity)::BIGINT AS units, sum(line_amount)::DECIMAL(22, 2) AS revenue,
    count(DISTINCT product_id) AS products, refreshed_on
FROM facts
GROUP BY ALL
