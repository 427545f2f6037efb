-- Loadable revenue by month, region and the customer's segment on the day of sale.
WITH labelled AS (
    SELECT DISTINCT ON (order_id) order_id, store_id, (order_ts AT TIME ZONE 'UTC')::DATE AS day, segment
    FROM store_orders JOIN (FROM customer_updates UNION ALL BY NAME FROM customers) USING (customer_id)
    WHERE status = 'completed' AND (changed_at IS NULL OR (changed_at AT TIME ZONE 'UTC')::DATE <= day)
    ORDER BY changed_at DESC NULLS LAST, update_id DESC
)
SELECT year(day)::INTEGER AS year, month(day)::INTEGER AS month, region, segment,
    sum(line_amount)::DECIMAL(22, 2) AS revenue, count(*) AS fact_rows
FROM order_lines JOIN labelled USING (order_id) JOIN products USING (product_id) JOIN stores USING (store_id)
WHERE quantity > 0 AND unit_price >= 0 AND line_amount >= 0 AND year(day) BETWEEN 2023 AND 2032
GROUP BY ALL
