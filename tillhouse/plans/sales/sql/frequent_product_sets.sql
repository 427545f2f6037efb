-- Sets of two to four products, each size grown from the frequent sets of the size below.
WITH items AS (
    SELECT DISTINCT order_id, product_id FROM order_lines JOIN store_orders USING (order_id) WHERE status = 'completed'
), everything AS (
    SELECT count(DISTINCT order_id) AS all_baskets, greatest(5, (all_baskets + 499) // 500) AS needed FROM items
), twos AS (
    SELECT order_id, [a.product_id, b.product_id] AS ids
    FROM items a JOIN items b USING (order_id)
    WHERE a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY ids) >= (SELECT needed FROM everything)
), threes AS (
    SELECT order_id, list_append(twos.ids, product_id) AS longer
    FROM twos JOIN items USING (order_id)
    WHERE product_id > twos.ids[2]
    QUALIFY count(*) OVER (PARTITION BY longer) >= (SELECT needed FROM everything)
), fours AS (
    SELECT order_id, list_append(longer, product_id) AS longest
    FROM threes JOIN items USING (order_id)
    WHERE product_id > longer[3]
    QUALIFY count(*) OVER (PARTITION BY longest) >= (SELECT needed FROM everything)
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INTEGER AS set_size, count(*) AS baskets,
    count(*) / (SELECT all_baskets FROM everything) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY ids
