-- Archived revenue per fiscal quarter and promotion.
WITH facts AS (SELECT *, try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS day FROM archive_fact_sales)
SELECT (year(day) - (month(day) = 1)::INTEGER)::INTEGER AS fiscal_year,
    ((month(day) + 10) % 12 // 3 + 1)::INTEGER AS fiscal_quarter,
    ifnull(p.promotion_id, -1) AS promotion_id, ifnull(p.promotion_name, 'No Promotion') AS promotion_name,
    count(*) AS fact_rows, sum(line_amount)::DECIMAL(22, 2) AS revenue
FROM facts LEFT JOIN promotions p ON p.promotion_id = nullif(promotion_key, -1)
WHERE day IS NOT NULL AND date_key // 10000 BETWEEN 2023 AND 2032
GROUP BY ALL
