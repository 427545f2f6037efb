-- Orders per number of lines, without gaps.
WITH sizes AS (
    SELECT order_id, count(order_line_id) AS line_count
    FROM store_orders LEFT JOIN order_lines USING (order_id)
    GROUP BY ALL
), counted AS (
    SELECT line_count, count(order_id) AS orders
    FROM (SELECT unnest(generate_series(0, max(line_count))) AS line_count FROM sizes)
        LEFT JOIN sizes USING (line_count)
    GROUP BY ALL
)
SELECT *, (sum(orders) OVER (ORDER BY line_count))::BIGINT AS cumulative_orders FROM counted
