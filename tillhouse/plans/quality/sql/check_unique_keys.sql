-- Key values that occur more than once.
WITH tested (check_name, key_value) AS (
    SELECT 'fact_sales.sales_key', sales_key FROM archive_fact_sales
    UNION ALL SELECT 'fact_sales.order_line_id', order_line_id FROM archive_fact_sales
    UNION ALL SELECT 'dim_customer.customer_key', customer_key FROM archive_dim_customer
    UNION ALL SELECT 'dim_customer.current_customer_id', customer_id FROM archive_dim_customer WHERE is_current
    UNION ALL SELECT 'staged_sales.order_line_id', order_line_id FROM staged_sales
)
SELECT *, count(*) AS copies FROM tested GROUP BY ALL HAVING copies > 1
