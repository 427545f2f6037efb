-- The monthly region summary recomputed in full under the final statuses.
WITH changes AS (
    SELECT DISTINCT ON (order_id) order_id, status AS new_status
    FROM order_updates
    ORDER BY changed_at DESC, update_id DESC
), settled AS (
    SELECT order_id, store_id, date_trunc('month', order_ts AT TIME ZONE 'UTC')::DATE AS sale_month,
        ifnull(new_status, status) = 'completed' AS counts,
        bool_or(counts != (status = 'completed')) OVER (PARTITION BY sale_month) AS refreshed
    FROM store_orders LEFT JOIN changes USING (order_id)
)
SELECT region, sale_month AS month, sum(line_amount)::DECIMAL(22, 2) AS revenue, count(DISTINCT order_id) AS orders,
    refreshed
FROM order_lines JOIN settled USING (order_id) JOIN stores USING (store_id)
WHERE counts
GROUP BY ALL
