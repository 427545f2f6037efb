-- Sold lines per month and outcome of a first load.
WITH sold AS (
    SELECT *, strftime(order_ts AT TIME ZONE 'UTC', '%Y%m')::INTEGER AS sale_month
    FROM order_lines JOIN store_orders USING (order_id)
    WHERE status = 'completed'
)
SELECT sale_month,
    CASE
        WHEN sale_month // 100 NOT BETWEEN 2023 AND 2032 THEN 'outside_calendar'
        WHEN full_name IS NULL THEN 'unknown_customer'
        WHEN unit_price IS NULL THEN 'unknown_product'
        WHEN region IS NULL THEN 'unknown_store'
        WHEN quantity <= 0 THEN 'quantity_not_positive'
        WHEN unit_price < 0 THEN 'unit_price_invalid'
        WHEN line_amount < 0 THEN 'line_amount_invalid'
        ELSE 'loaded'
    END AS outcome,
    count(*) AS line_count, sum(line_amount)::DECIMAL(22, 2) AS amount
FROM sold LEFT JOIN customers USING (customer_id) LEFT JOIN products USING (product_id)
    LEFT JOIN stores USING (store_id)
GROUP BY ALL
