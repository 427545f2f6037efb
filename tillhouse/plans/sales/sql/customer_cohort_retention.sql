-- Buyers per month of first purchase and months since.
WITH purchases AS (
    SELECT customer_id, date_trunc('month', order_ts AT TIME ZONE 'UTC')::DATE AS sale_month,
        min(sale_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM store_orders
    WHERE status = 'completed'
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY ALL
), activity AS (
    SELECT cohort_month, date_diff('month', cohort_month, sale_month)::INTEGER AS months_since, cohort_size,
        count(DISTINCT customer_id) AS active_customers, count(*) AS orders
    FROM purchases JOIN cohorts USING (cohort_month)
    GROUP BY ALL
)
SELECT *, ((active_customers * 2000 + cohort_size) // (2 * cohort_size) * 0.1)::DECIMAL(4, 1) AS retention_pct
FROM activity
