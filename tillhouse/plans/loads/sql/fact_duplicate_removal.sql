-- Archived facts that repeat the order line of one with a lower key.
SELECT sales_key, order_line_id, min(sales_key) OVER (PARTITION BY order_line_id) AS kept_sales_key, date_key,
    line_amount
FROM archive_fact_sales
QUALIFY sales_key != kept_sales_key
