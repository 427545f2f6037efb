-- Rejected staged lines, judged again with the customers of the change feed.
WITH judged AS (
    SELECT * EXCLUDE (received_at),
        coalesce(
            if(quantity > 0, NULL, 'quantity_not_positive'),
            if(unit_price >= 0, NULL, 'unit_price_invalid'),
            if(line_amount >= 0, NULL, 'line_amount_invalid')
        ) AS bad_value,
        if(customer_id IN (SELECT customer_id FROM customers), NULL, 'unknown_customer') AS not_listed,
        customer_id IN (SELECT customer_id FROM customer_updates) AS in_feed,
        coalesce(
            if(product_id IN (SELECT product_id FROM products), NULL, 'unknown_product'),
            if(store_id IN (SELECT store_id FROM stores), NULL, 'unknown_store')
        ) AS bad_reference
    FROM staged_sales
)
SELECT * EXCLUDE (bad_value, not_listed, in_feed, bad_reference),
    coalesce(bad_value, not_listed, bad_reference) AS first_violation,
    coalesce(bad_value, if(in_feed, NULL, not_listed), bad_reference) AS violation
FROM judged
WHERE first_violation IS NOT NULL
