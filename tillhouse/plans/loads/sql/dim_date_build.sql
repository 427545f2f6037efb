-- The calendar from 2023 to 2032.
WITH days AS (
    SELECT DATE '2023-01-01' + n::INTEGER AS d,
        MAP {'01-01': 'New Year''s Day', '07-04': 'Independence Day', '12-25': 'Christmas Day'}[strftime(d, '%m-%d')]
            AS holiday
    FROM range(3653) AS offsets(n)
)
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d AS full_date,
    year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter, month(d)::INTEGER AS month,
    monthname(d) AS month_name, strftime(d, '%b') AS month_short, format('Q{}', quarter(d)) AS quarter_name,
    strftime(d, '%Y-%m') AS year_month, day(d)::INTEGER AS day_of_month, dayofyear(d)::INTEGER AS day_of_year,
    week(d)::INTEGER AS week_of_year, isodow(d)::INTEGER AS day_of_week, dayname(d) AS day_name,
    isodow(d) > 5 AS is_weekend, (year(d) - (month(d) = 1)::INTEGER)::INTEGER AS fiscal_year,
    ((month(d) + 10) % 12 // 3 + 1)::INTEGER AS fiscal_quarter, holiday IS NOT NULL AS is_holiday,
        holiday AS holiday_name
FROM days
