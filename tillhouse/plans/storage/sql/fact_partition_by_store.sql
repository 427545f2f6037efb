-- Control totals of the archived facts per store.
SELECT store_key, store_name, count(*) AS fact_rows, sum(quantity)::BIGINT AS units,
    sum(line_amount)::DECIMAL(22, 2) AS revenue
FROM archive_fact_sales LEFT JOIN stores ON store_id = store_key
GROUP BY ALL
