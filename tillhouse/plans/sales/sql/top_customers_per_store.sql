-- Each store's three best customers; names are attached after ranking.
WITH best AS (
    SELECT store_id, customer_id, sum(line_amount)::DECIMAL(22, 2) AS revenue,
        (row_number() OVER (PARTITION BY store_id ORDER BY sum(line_amount) DESC, customer_id))::INTEGER AS place
    FROM order_lines JOIN store_orders USING (order_id)
    WHERE status = 'completed'
    GROUP BY store_id, customer_id
    QUALIFY place <= 3
)
SELECT store_id, store_name, customer_id, full_name, revenue, place AS rank_in_store
FROM best JOIN stores USING (store_id) JOIN customers USING (customer_id)
ORDER BY store_name, place
