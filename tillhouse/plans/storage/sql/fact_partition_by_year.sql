-- Control totals of the archived facts per year.
SELECT floor(date_key / 10000)::INTEGER AS year, count(*) AS fact_rows, count(DISTINCT order_line_id) AS distinct_lines,
    sum(line_amount)::DECIMAL(22, 2) AS revenue, min(date_key) AS first_date_key, max(date_key) AS last_date_key
FROM archive_fact_sales
GROUP BY ALL
