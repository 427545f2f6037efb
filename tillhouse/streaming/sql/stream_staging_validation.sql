-- Staged lines per day of arrival and outcome.
WITH judged AS (
    SELECT (received_at AT TIME ZONE 'UTC')::DATE AS received_day, line_amount, coalesce(
        if(quantity > 0, NULL, 'quantity_not_positive'),
        if(unit_price >= 0, NULL, 'unit_price_invalid'),
        if(line_amount >= 0, NULL, 'line_amount_invalid'),
        if(customer_id IN (SELECT customer_id FROM customers), NULL, 'unknown_customer'),
        if(product_id IN (SELECT product_id FROM products), NULL, 'unknown_product'),
        if(store_id IN (SELECT store_id FROM stores), 'clean', 'unknown_store')
    ) AS outcome
    FROM staged_sales
)
SELECT received_day, outcome, count(*) AS row_count, sum(line_amount)::DECIMAL(22, 2) AS amount FROM judged GROUP BY ALL
