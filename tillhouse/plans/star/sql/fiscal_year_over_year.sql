-- Archived revenue per category and fiscal quarter, against the year before.
WITH facts AS (
    SELECT *, try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS day FROM archive_fact_sales
), quarters AS (
    SELECT category, (year(day) - (month(day) = 1)::INTEGER)::INTEGER AS fiscal_year,
        ((month(day) + 10) % 12 // 3 + 1)::INTEGER AS fiscal_quarter, sum(line_amount)::DECIMAL(22, 2) AS revenue
    FROM facts JOIN products ON product_id = product_key
    WHERE day IS NOT NULL AND date_key // 10000 BETWEEN 2023 AND 2032
    GROUP BY ALL
), earlier AS (
    SELECT category, fiscal_year + 1 AS fiscal_year, fiscal_quarter, revenue AS prior_year_revenue FROM quarters
), cents AS (
    SELECT *, (prior_year_revenue * 100)::BIGINT AS base, (revenue * 100)::BIGINT - base AS rise
    FROM quarters LEFT JOIN earlier USING (category, fiscal_year, fiscal_quarter)
)
SELECT category, fiscal_year, fiscal_quarter, revenue,
    (sum(revenue) OVER (PARTITION BY category, fiscal_year ORDER BY fiscal_quarter))::DECIMAL(22, 2) AS year_to_date,
    prior_year_revenue,
    (sign(rise) * sign(base) * ((abs(rise) * 2000 + abs(base)) // nullif(2 * abs(base), 0)) * 0.1)::DECIMAL(26, 1)
        AS growth_pct
FROM cents
