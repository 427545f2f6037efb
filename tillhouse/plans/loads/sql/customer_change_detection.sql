-- Current versions that differ from the customer extract.
SELECT customer_key, customer_id, c.city AS new_city, c.segment AS new_segment,
    c.city != d.city AS city_changed, c.segment != d.segment AS segment_changed,
    c.full_name != d.full_name AS name_changed, c.email IS DISTINCT FROM d.email AS email_changed,
    city_changed OR segment_changed AS needs_version
FROM archive_dim_customer d JOIN customers c USING (customer_id)
WHERE is_current AND (needs_version OR name_changed OR email_changed)
