-- Rows that break each value rule.
WITH results (table_name, rule, checked, failed) AS (
    SELECT 'staged_sales', 'quantity_positive', count(*), count(*) FILTER (quantity <= 0) FROM staged_sales
    UNION ALL
    SELECT 'staged_sales', 'unit_price_non_negative', count(*), count(*) FILTER (unit_price < 0) FROM staged_sales
    UNION ALL
    SELECT 'staged_sales', 'line_amount_non_negative', count(*), count(*) FILTER (line_amount < 0) FROM staged_sales
    UNION ALL
    SELECT 'archive_fact_sales', 'quantity_positive', count(*), count(*) FILTER (quantity <= 0) FROM archive_fact_sales
    UNION ALL
    SELECT 'archive_fact_sales', 'unit_price_non_negative', count(*), count(*) FILTER (unit_price < 0)
    FROM archive_fact_sales
    UNION ALL
    SELECT 'archive_fact_sales', 'line_amount_non_negative', count(*), count(*) FILTER (line_amount < 0)
    FROM archive_fact_sales
    UNION ALL
    SELECT 'store_orders', 'status_allowed', count(*),
        count(*) FILTER (status NOT IN ('completed', 'cancelled', 'returned'))
    FROM store_orders
    UNION ALL
    SELECT 'run_audit', 'status_allowed', count(*), count(*) FILTER (status NOT IN ('running', 'success', 'failed'))
    FROM run_audit
)
SELECT *, if(failed = 0, 'PASS', 'FAIL') AS status FROM results
