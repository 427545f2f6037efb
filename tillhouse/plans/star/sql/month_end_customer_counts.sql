-- Customers per city and segment at the seventeen month ends of the archive.
WITH month_ends AS (
    SELECT last_day(DATE '2023-01-01' + to_months(n::INTEGER)) AS month_end FROM range(17) AS months(n)
), represented AS (
    SELECT DISTINCT ON (month_end, customer_id) month_end, city, segment
    FROM month_ends JOIN archive_dim_customer ON valid_from <= month_end AND month_end < valid_to
    ORDER BY customer_key DESC
)
SELECT *, count(*) AS customers FROM represented GROUP BY ALL
