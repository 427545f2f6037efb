-- Row count and revenue of each report in the pack.
WITH sold AS (
    SELECT store_id, customer_id, (order_ts AT TIME ZONE 'UTC')::DATE AS day, line_amount
    FROM order_lines JOIN store_orders USING (order_id)
    WHERE status = 'completed'
), best AS (
    SELECT store_id, customer_id, sum(line_amount) AS spent
    FROM sold
    GROUP BY store_id, customer_id
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY spent DESC, customer_id) <= 3
), report_rows (name, revenue) AS (
    SELECT 'region_revenue', sum(line_amount) FROM sold JOIN stores USING (store_id) GROUP BY region
    UNION ALL SELECT 'monthly_revenue', sum(line_amount) FROM sold GROUP BY last_day(day)
    UNION ALL SELECT 'daily_revenue', sum(line_amount) FROM sold GROUP BY day
    UNION ALL SELECT 'top_customers', spent FROM best JOIN stores USING (store_id) JOIN customers USING (customer_id)
    UNION ALL SELECT 'customers_without_orders', NULL FROM customers ANTI JOIN store_orders USING (customer_id)
), reports (report) AS (
    VALUES ('region_revenue'), ('monthly_revenue'), ('daily_revenue'), ('top_customers'), ('customers_without_orders')
)
SELECT report, count(name) AS row_count, sum(revenue)::DECIMAL(22, 2) AS revenue_total
FROM reports LEFT JOIN report_rows ON name = report
GROUP BY ALL
