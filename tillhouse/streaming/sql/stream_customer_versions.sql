-- City and segment history from each day's last save.
WITH states AS (
    SELECT DISTINCT ON (customer_id, day) customer_id, (changed_at AT TIME ZONE 'UTC')::DATE AS day, city, segment
    FROM customer_updates
    ORDER BY changed_at DESC, update_id DESC
), openings AS (
    FROM states
    QUALIFY [city, segment] IS DISTINCT FROM lag([city, segment]) OVER (PARTITION BY customer_id ORDER BY day)
)
SELECT customer_id, day AS valid_from, lead(day, 1, DATE '9999-12-31') OVER history AS valid_to, city, segment,
    lead(day) OVER history IS NULL AS is_current
FROM openings
WINDOW history AS (PARTITION BY customer_id ORDER BY day)
