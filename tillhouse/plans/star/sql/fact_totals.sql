-- Control totals of the archived facts.
SELECT count(*) AS fact_rows, sum(line_amount)::DECIMAL(22, 2) AS fact_revenue,
    min(date_key) AS first_date_key, max(date_key) AS last_date_key
FROM archive_fact_sales
