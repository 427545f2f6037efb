-- Lines that the tills and the order system do not agree on.
WITH source AS (
    SELECT order_lines.*
    FROM order_lines JOIN store_orders USING (order_id)
    WHERE status = 'completed' AND order_ts >= TIMESTAMPTZ '2025-09-01 00:00:00+00'
), compared AS (
    SELECT order_line_id, count(t.order_id) AS staged_rows,
        count(*) FILTER (
            t.order_id IS NOT NULL AND s.order_id IS NOT NULL
            AND (t.order_id = s.order_id AND t.product_id = s.product_id AND t.quantity = s.quantity
                AND t.line_amount = s.line_amount) IS NOT TRUE
        ) AS differing_rows,
        s.line_amount AS source_amount
    FROM source s FULL JOIN staged_sales t USING (order_line_id)
    GROUP BY ALL
)
SELECT order_line_id,
    CASE WHEN staged_rows = 0 THEN 'not_staged' WHEN source_amount IS NULL THEN 'not_in_source' ELSE 'differs' END
        AS finding,
    staged_rows, differing_rows, source_amount
FROM compared
WHERE staged_rows = 0 OR source_amount IS NULL OR differing_rows > 0
