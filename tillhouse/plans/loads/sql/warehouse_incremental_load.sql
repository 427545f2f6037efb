-- The facts after three runs. A line can only be loaded by the first run that sees its order.
WITH runs AS (
    SELECT unnest([DATE '2025-01-01', DATE '2025-07-01', DATE '2025-12-01']) AS run_day
), seen_customers AS (
    SELECT DISTINCT ON (run_day, customer_id) run_day, customer_id, city, segment, signup_date
    FROM (FROM customer_updates UNION ALL BY NAME FROM customers)
        JOIN runs ON changed_at IS NULL OR changed_at AT TIME ZONE 'UTC' < run_day
    ORDER BY changed_at DESC NULLS LAST, update_id DESC
), first_orders AS (
    SELECT run_day, customer_id, min(order_ts AT TIME ZONE 'UTC')::DATE AS first_order
    FROM store_orders JOIN runs ON recorded_at AT TIME ZONE 'UTC' < run_day
    GROUP BY ALL
), versions AS (
    SELECT run_day AS opened_on, customer_id, city, segment,
        if(lag(city) OVER history IS NULL, least(signup_date, first_order), run_day) AS valid_from
    FROM seen_customers LEFT JOIN first_orders USING (run_day, customer_id)
    WINDOW history AS (PARTITION BY customer_id ORDER BY run_day)
    QUALIFY [city, segment] IS DISTINCT FROM lag([city, segment]) OVER history
), sold AS (
    SELECT *, (order_ts AT TIME ZONE 'UTC')::DATE AS day,
        (SELECT min(run_day) FROM runs WHERE recorded_at AT TIME ZONE 'UTC' < run_day) AS loaded_on
    FROM order_lines JOIN store_orders USING (order_id)
    WHERE status = 'completed'
), extracted AS (
    FROM sold
    WHERE loaded_on IS NOT NULL
    WINDOW earlier_runs AS (ORDER BY loaded_on RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
    QUALIFY (order_ts <= max(order_ts) OVER earlier_runs) IS NOT TRUE
)
SELECT DISTINCT ON (order_line_id) order_line_id, strftime(day, '%Y%m%d')::INTEGER AS date_key, customer_id, city,
    segment, valid_from, unit_price, line_amount, loaded_on
FROM extracted JOIN versions USING (customer_id) JOIN products USING (product_id) JOIN stores USING (store_id)
WHERE opened_on <= loaded_on AND valid_from <= day
    AND quantity > 0 AND unit_price >= 0 AND line_amount >= 0 AND year(day) BETWEEN 2023 AND 2032
ORDER BY opened_on DESC
