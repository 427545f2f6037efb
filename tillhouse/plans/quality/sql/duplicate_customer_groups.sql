-- Each customer with the lowest id that a chain of shared emails or names and cities reaches.
WITH RECURSIVE plain AS (
    SELECT customer_id, nullif(translate(
        trim(COLUMNS(['email', 'full_name', 'city']), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ), '')
    FROM customers
), traits AS (
    SELECT customer_id, [email] AS trait FROM plain WHERE email != 'none@till.example'
    UNION ALL
    SELECT customer_id, [full_name, city] FROM plain WHERE full_name IS NOT NULL AND city IS NOT NULL
), spokes AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY trait) AS hub FROM traits
), links (here, there) AS (
    SELECT customer_id, hub FROM spokes UNION SELECT hub, customer_id FROM spokes
), reached (customer_id, here) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT customer_id, there FROM reached JOIN links USING (here)
)
SELECT customer_id, min(here) AS group_id, count(*) OVER (PARTITION BY min(here)) AS group_size
FROM reached
GROUP BY customer_id
