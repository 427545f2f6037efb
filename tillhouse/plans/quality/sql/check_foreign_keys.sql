-- References without a parent row.
WITH dangling (check_name, missing_key) AS (
    SELECT 'store_orders.customer_id', customer_id FROM store_orders ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'store_orders.store_id', store_id FROM store_orders ANTI JOIN stores USING (store_id)
    UNION ALL
    SELECT 'order_lines.order_id', order_id FROM order_lines ANTI JOIN store_orders USING (order_id)
    UNION ALL
    SELECT 'order_lines.product_id', product_id FROM order_lines ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'archive_fact_sales.customer_key', customer_key
    FROM archive_fact_sales ANTI JOIN archive_dim_customer USING (customer_key)
    UNION ALL
    SELECT 'archive_fact_sales.product_key', product_key
    FROM archive_fact_sales ANTI JOIN products ON product_id = product_key
    UNION ALL
    SELECT 'archive_fact_sales.store_key', store_key FROM archive_fact_sales ANTI JOIN stores ON store_id = store_key
    UNION ALL
    SELECT 'archive_fact_sales.promotion_key', promotion_key
    FROM archive_fact_sales ANTI JOIN promotions ON promotion_id = promotion_key
    WHERE promotion_key != -1
    UNION ALL
    SELECT 'archive_fact_sales.date_key', date_key
    FROM archive_fact_sales
    WHERE try_strptime(date_key::VARCHAR, '%Y%m%d') IS NULL OR date_key // 10000 NOT BETWEEN 2023 AND 2032
)
SELECT *, count(*) AS child_rows FROM dangling GROUP BY ALL
