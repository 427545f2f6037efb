-- The four checks of the archived star on 2025-12-01.
WITH failures AS (
    SELECT count(*) FILTER (customer_key NOT IN (SELECT customer_key FROM archive_dim_customer))
            AS "fact_sales.no_orphan_customers",
        (SELECT count(*) FROM (SELECT 1 FROM archive_dim_customer GROUP BY customer_id HAVING count_if(is_current) > 1))
            AS "dim_customer.one_current_per_id",
        count(*) FILTER (quantity * unit_price != line_amount) AS "fact_sales.amount_consistency",
        count(*) FILTER (date_key > 20251201) AS "fact_sales.no_future_dates"
    FROM archive_fact_sales
)
SELECT check_name, failed, if(failed = 0, 'PASS', 'FAIL') AS status
FROM (UNPIVOT failures ON COLUMNS(*) INTO NAME check_name VALUE failed)
ORDER BY 2 DESC, 1
