-- Archived units and revenue per day, store and category.
SELECT try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS day, store_id, store_name, category,
    sum(quantity)::BIGINT AS units, sum(line_amount)::DECIMAL(22, 2) AS revenue
FROM archive_fact_sales JOIN stores ON store_id = store_key JOIN products ON product_id = product_key
WHERE day IS NOT NULL AND date_key // 10000 BETWEEN 2023 AND 2032
GROUP BY ALL
