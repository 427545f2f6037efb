-- The hundredth of each store's orders, rounded up, with the lowest draws.
SELECT order_id, store_id, order_ts, status,
    ('0x' || md5(order_id || ':42')[:8])::BIGINT AS draw,
    count(*) OVER (PARTITION BY store_id) AS store_order_count
FROM store_orders
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY draw, order_id) <= (store_order_count + 99) // 100
