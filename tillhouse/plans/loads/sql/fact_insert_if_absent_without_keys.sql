-- The facts that the staged lines add to the archive, less their surrogate key.
WITH usable AS (
    SELECT *, (sale_ts AT TIME ZONE 'UTC')::DATE AS day
    FROM staged_sales SEMI JOIN products USING (product_id) SEMI JOIN stores USING (store_id)
        ANTI JOIN archive_fact_sales USING (order_line_id)
    WHERE quantity > 0 AND unit_price >= 0 AND line_amount >= 0 AND year(day) BETWEEN 2023 AND 2032
)
SELECT DISTINCT ON (order_line_id) order_line_id, order_id, strftime(day, '%Y%m%d')::INTEGER AS date_key, customer_key,
    product_id AS product_key, store_id AS store_key, -1::BIGINT AS promotion_key, quantity, unit_price, line_amount
FROM usable JOIN archive_dim_customer USING (customer_id)
WHERE valid_from <= day AND day < valid_to
ORDER BY received_at, order_id, sale_ts, customer_id, product_id, store_id, quantity, unit_price, line_amount,
    customer_key DESC
