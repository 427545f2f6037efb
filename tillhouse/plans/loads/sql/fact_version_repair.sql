-- Archived facts whose customer version does not cover their day, with the version that does.
WITH misplaced AS (
    SELECT sales_key, try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS sale_day, customer_id,
        customer_key AS old_customer_key
    FROM archive_fact_sales JOIN archive_dim_customer USING (customer_key)
    WHERE date_key // 10000 BETWEEN 2023 AND 2032 AND NOT (valid_from <= sale_day AND sale_day < valid_to)
)
SELECT m.*, max(customer_key) AS new_customer_key
FROM misplaced m LEFT JOIN archive_dim_customer d
    ON d.customer_id = m.customer_id AND valid_from <= sale_day AND sale_day < valid_to
GROUP BY ALL
