-- Loadable sales per customer, city and segment at sale, and store, under the latest contacts and store names.
WITH people AS (
    FROM customer_updates UNION ALL BY NAME FROM customers
), labelled AS (
    SELECT DISTINCT ON (order_id) order_id, customer_id, store_id, (order_ts AT TIME ZONE 'UTC')::DATE AS day,
        city, segment
    FROM store_orders JOIN people USING (customer_id)
    WHERE status = 'completed' AND (changed_at IS NULL OR (changed_at AT TIME ZONE 'UTC')::DATE <= day)
    ORDER BY changed_at DESC NULLS LAST, update_id DESC
), contacts AS (
    SELECT DISTINCT ON (customer_id) customer_id, full_name, email
    FROM people
    ORDER BY changed_at DESC NULLS LAST, update_id DESC
)
SELECT customer_id, city, segment, store_id, full_name, email,
    if(store_id = 3, 'Central Market', store_name) AS store_name, if(store_id = 3, 'Central', region) AS region,
    count(*) AS fact_rows, sum(line_amount)::DECIMAL(22, 2) AS revenue
FROM order_lines JOIN labelled USING (order_id) JOIN contacts USING (customer_id) JOIN products USING (product_id)
    JOIN stores USING (store_id)
WHERE quantity > 0 AND unit_price >= 0 AND line_amount >= 0 AND year(day) BETWEEN 2023 AND 2032
GROUP BY ALL
