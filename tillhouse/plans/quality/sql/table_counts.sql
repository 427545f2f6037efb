-- Rows per table of the order system.
WITH all_rows (name) AS (
    SELECT 'customers' FROM customers UNION ALL SELECT 'stores' FROM stores UNION ALL SELECT 'products' FROM products
    UNION ALL SELECT 'store_orders' FROM store_orders UNION ALL SELECT 'order_lines' FROM order_lines
)
PIVOT all_rows ON name IN ('customers', 'stores', 'products', 'store_orders', 'order_lines')
