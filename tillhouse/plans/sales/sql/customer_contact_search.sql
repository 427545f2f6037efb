-- The default contact list.
SELECT customer_id, full_name, ifnull(email, '(no email on file)') AS contact, segment, signup_date
FROM customers
WHERE segment IN ('Loyalty', 'Premium')
    AND year(signup_date) IN (2023, 2024)
    AND (email IS NULL OR email ILIKE '%@postbox.example')
    AND NOT starts_with(full_name, 'Buying club')
