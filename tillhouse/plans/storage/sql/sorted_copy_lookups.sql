-- One customer's orders, one store's orders of a month and one product's lines, each joined to the other side.
WITH joined AS (
    SELECT order_id, customer_id, store_id, order_ts, status, order_line_id, product_id, quantity, line_amount
    FROM store_orders FULL JOIN order_lines USING (order_id)
)
SELECT 'customer' AS lookup, * FROM joined WHERE customer_id = 42
UNION ALL
SELECT 'store_period', * FROM joined
WHERE store_id = 3 AND order_ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
    AND order_ts < TIMESTAMPTZ '2025-02-01 00:00:00+00'
UNION ALL
SELECT 'product', * FROM joined WHERE product_id = 7
