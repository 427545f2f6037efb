-- The last delivery of each staged line.
SELECT *, count(*) OVER (PARTITION BY order_line_id) AS deliveries
FROM staged_sales
QUALIFY row_number() OVER (
    PARTITION BY order_line_id
    ORDER BY received_at DESC, order_id DESC, sale_ts DESC, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
        store_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST, line_amount DESC NULLS LAST
) = 1
