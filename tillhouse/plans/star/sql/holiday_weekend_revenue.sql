-- Archived revenue per region and kind of day.
WITH facts AS (
    SELECT *, try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS day FROM archive_fact_sales
), kinds AS (
    SELECT region,
        CASE date_key % 10000
            WHEN 101 THEN 'New Year''s Day' WHEN 704 THEN 'Independence Day' WHEN 1225 THEN 'Christmas Day'
            ELSE if(isodow(day) > 5, 'Weekend', 'Weekday')
        END AS day_type,
        count(DISTINCT day) AS trading_days, sum(line_amount)::DECIMAL(22, 2) AS revenue
    FROM facts JOIN stores ON store_id = store_key
    WHERE day IS NOT NULL AND date_key // 10000 BETWEEN 2023 AND 2032
    GROUP BY ALL
)
SELECT *, (sign(revenue) * (((abs(revenue) * 200)::BIGINT + trading_days) // (2 * trading_days)) * 0.01)::DECIMAL(22, 2)
    AS avg_daily_revenue
FROM kinds
