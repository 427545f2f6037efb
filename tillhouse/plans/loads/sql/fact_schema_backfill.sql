-- The archived facts with a fiscal period and a promotion key.
WITH facts AS (
    SELECT *, if(date_key // 10000 BETWEEN 2023 AND 2032, try_strptime(date_key::VARCHAR, '%Y%m%d'), NULL) AS day
    FROM archive_fact_sales
)
SELECT sales_key, date_key, order_line_id, ifnull(promotion_key, -1) AS promotion_key,
    (year(day) - (month(day) = 1)::INTEGER)::INTEGER AS fiscal_year,
    ((month(day) + 10) % 12 // 3 + 1)::INTEGER AS fiscal_quarter, line_amount
FROM facts
