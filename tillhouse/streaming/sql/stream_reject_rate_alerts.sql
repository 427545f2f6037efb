-- Staged lines counted in each of the four day-long windows that hold their arrival.
WITH counted AS (
    SELECT time_bucket(INTERVAL 6 HOUR, received_at AT TIME ZONE 'UTC') - to_hours(unnest([0, 6, 12, 18])) AS opens,
        (quantity > 0 AND unit_price >= 0 AND line_amount >= 0 AND customer_id IN (SELECT customer_id FROM customers)
            AND product_id IN (SELECT product_id FROM products) AND store_id IN (SELECT store_id FROM stores)
        ) IS NOT TRUE AS rejected
    FROM staged_sales
)
SELECT opens AT TIME ZONE 'UTC' AS window_start, (opens + INTERVAL 24 HOUR) AT TIME ZONE 'UTC' AS window_end,
    count(*) AS rows_read, count(*) FILTER (rejected) AS rows_rejected, rows_rejected * 100 > rows_read AS should_alert
FROM counted
GROUP BY opens
