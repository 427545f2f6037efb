-- Each customer's latest save, else their row in the extract.
WITH saves AS (SELECT DISTINCT ON (customer_id) * FROM customer_updates ORDER BY changed_at DESC, update_id DESC)
SELECT customer_id, s.full_name, s.email, s.city, s.segment, s.signup_date, changed_at AS last_changed_at,
    CASE
        WHEN c.full_name IS NULL THEN 'inserted'
        WHEN s.full_name = c.full_name AND s.email IS NOT DISTINCT FROM c.email AND s.city = c.city
            AND s.segment = c.segment AND s.signup_date = c.signup_date THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM saves s LEFT JOIN customers c USING (customer_id)
UNION ALL
SELECT *, NULL, 'unchanged' FROM customers ANTI JOIN saves USING (customer_id)
