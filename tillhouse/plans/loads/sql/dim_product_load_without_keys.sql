-- The product dimension after its first load on 2025-12-01, less its surrogate key.
SELECT products.*, ifnull(min(order_ts AT TIME ZONE 'UTC')::DATE, DATE '2025-12-01') AS valid_from,
    DATE '9999-12-31' AS valid_to, true AS is_current
FROM products LEFT JOIN (order_lines JOIN store_orders USING (order_id)) USING (product_id)
GROUP BY ALL
