-- Numbered customer versions from the extract and each day's last save.
WITH states AS (
    (
        SELECT DISTINCT ON (customer_id, day) * EXCLUDE (update_id, changed_at),
            (changed_at AT TIME ZONE 'UTC')::DATE AS day
        FROM customer_updates
        ORDER BY changed_at DESC, update_id DESC
    )
    UNION ALL
    SELECT *, DATE '-infinity' FROM customers
), openings AS (
    FROM states
    QUALIFY [city, segment] IS DISTINCT FROM lag([city, segment]) OVER (PARTITION BY customer_id ORDER BY day)
), first_orders AS (
    SELECT customer_id, min(order_ts AT TIME ZONE 'UTC')::DATE AS first_order FROM store_orders GROUP BY ALL
)
SELECT customer_id, (row_number() OVER history)::INTEGER AS version,
    lead(full_name, 1, full_name) OVER history AS full_name, lead(email, 1, email) OVER history AS email, city, segment,
    if(row_number() OVER history = 1, least(signup_date, first_order), day) AS valid_from,
    lead(day, 1, DATE '9999-12-31') OVER history AS valid_to, lead(day) OVER history IS NULL AS is_current
FROM openings LEFT JOIN first_orders USING (customer_id)
WINDOW history AS (PARTITION BY customer_id ORDER BY day)
