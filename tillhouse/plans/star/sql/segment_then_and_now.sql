-- Archived sales by the segment then and the segment now.
WITH present AS (
    SELECT DISTINCT ON (customer_id) customer_id, segment AS segment_now
    FROM archive_dim_customer
    WHERE is_current
    ORDER BY customer_key DESC
)
SELECT segment AS segment_at_sale, ifnull(segment_now, '(none)') AS current_segment,
    count(DISTINCT customer_id) AS customers, count(*) AS fact_rows, sum(line_amount)::DECIMAL(22, 2) AS revenue
FROM archive_fact_sales JOIN archive_dim_customer USING (customer_key) LEFT JOIN present USING (customer_id)
GROUP BY ALL
