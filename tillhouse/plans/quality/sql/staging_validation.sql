-- Every staged line with the first rule that it breaks.
SELECT * EXCLUDE (received_at), coalesce(
    if(quantity > 0, NULL, 'quantity_not_positive'),
    if(unit_price >= 0, NULL, 'unit_price_invalid'),
    if(line_amount >= 0, NULL, 'line_amount_invalid'),
    if(customer_id IN (SELECT customer_id FROM customers), NULL, 'unknown_customer'),
    if(product_id IN (SELECT product_id FROM products), NULL, 'unknown_product'),
    if(store_id IN (SELECT store_id FROM stores), NULL, 'unknown_store')
) AS violation
FROM staged_sales
