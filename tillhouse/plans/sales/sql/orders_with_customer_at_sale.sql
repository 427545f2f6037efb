-- Each order with the newest state that its customer had by the end of the day of sale.
WITH states AS (
    SELECT customer_id, city, segment, changed_at, update_id FROM customer_updates
    UNION ALL BY NAME
    SELECT customer_id, city, segment FROM customers
)
SELECT order_id, customer_id, (order_ts AT TIME ZONE 'UTC')::DATE AS sale_day, city, segment
FROM store_orders JOIN states USING (customer_id)
WHERE changed_at IS NULL OR (changed_at AT TIME ZONE 'UTC')::DATE <= sale_day
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
