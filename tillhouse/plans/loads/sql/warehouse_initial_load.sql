-- Every loadable sold line with the attributes of its dimensions.
WITH dated AS (
    SELECT *, (order_ts AT TIME ZONE 'UTC')::DATE AS day, min(day) OVER (PARTITION BY customer_id) AS first_order
    FROM store_orders
)
SELECT order_line_id, order_id, strftime(day, '%Y%m%d')::INTEGER AS date_key, customer_id, segment,
    least(signup_date, first_order) AS customer_valid_from, product_id, category, store_id, region,
    -1::BIGINT AS promotion_key, quantity, unit_price, line_amount
FROM order_lines JOIN dated USING (order_id) JOIN customers USING (customer_id) JOIN products USING (product_id)
    JOIN stores USING (store_id)
WHERE status = 'completed' AND quantity > 0 AND unit_price >= 0 AND line_amount >= 0 AND year(day) BETWEEN 2023 AND 2032
