-- Rows read and admitted per table of the order system.
WITH good_products AS (
    FROM products WHERE unit_price >= 0
), good_orders AS (
    FROM store_orders SEMI JOIN customers USING (customer_id) SEMI JOIN stores USING (store_id)
), good_lines AS (
    FROM order_lines SEMI JOIN good_orders USING (order_id) SEMI JOIN good_products USING (product_id)
    WHERE quantity > 0
), counts (table_name, rows_read, rows_loaded) AS (
    SELECT 'customers', count(*), count(*) FROM customers
    UNION ALL SELECT 'stores', count(*), count(*) FROM stores
    UNION ALL SELECT 'products', count(*), (SELECT count(*) FROM good_products) FROM products
    UNION ALL SELECT 'store_orders', count(*), (SELECT count(*) FROM good_orders) FROM store_orders
    UNION ALL SELECT 'order_lines', count(*), (SELECT count(*) FROM good_lines) FROM order_lines
)
SELECT *, rows_read - rows_loaded AS rows_rejected FROM counts
