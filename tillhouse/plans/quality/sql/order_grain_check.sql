-- Orders with several lines.
SELECT * FROM (SELECT order_id, count(*) AS line_count FROM order_lines GROUP BY ALL) WHERE line_count >= 2
