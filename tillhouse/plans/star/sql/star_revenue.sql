-- Archived revenue by month, region and the segment of the version that each fact names.
WITH facts AS (SELECT *, try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS day FROM archive_fact_sales)
SELECT year(day)::INTEGER AS year, month(day)::INTEGER AS month, region, segment,
    sum(line_amount)::DECIMAL(22, 2) AS revenue
FROM facts JOIN archive_dim_customer USING (customer_key) JOIN stores ON store_id = store_key
WHERE day IS NOT NULL AND date_key // 10000 BETWEEN 2023 AND 2032
GROUP BY ALL
