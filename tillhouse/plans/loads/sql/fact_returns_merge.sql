-- Lines of orders that their latest update moves into or out of completed.
WITH changes AS (
    SELECT DISTINCT ON (order_id) order_id, status = 'completed' AS counts
    FROM order_updates
    ORDER BY changed_at DESC, update_id DESC
)
SELECT order_line_id, order_id, strftime(order_ts AT TIME ZONE 'UTC', '%Y%m%d')::INTEGER AS date_key,
    if(counts, 'insert', 'delete') AS action, if(counts, line_amount, -line_amount) AS revenue_delta
FROM order_lines JOIN store_orders USING (order_id) JOIN changes USING (order_id)
WHERE counts != (status = 'completed')
