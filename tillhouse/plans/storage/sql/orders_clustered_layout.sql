-- The figures per store that both sorted copies must reproduce.
WITH figures AS (
    SELECT store_id, count(*) AS orders, count(DISTINCT customer_id) AS customers,
        min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts
    FROM store_orders
    GROUP BY ALL
)
SELECT unnest(['by_customer', 'by_store_time']) AS layout, * FROM figures
