-- Monthly revenue and its growth, rounded in whole tenths of a percent.
WITH months AS (
    SELECT date_trunc('month', order_ts AT TIME ZONE 'UTC')::DATE AS month, sum(line_amount)::DECIMAL(22, 2) AS revenue
    FROM order_lines JOIN store_orders USING (order_id)
    WHERE status = 'completed'
    GROUP BY ALL
), cents AS (
    SELECT *, lag(revenue) OVER (ORDER BY month) AS prev_month,
        (prev_month * 100)::BIGINT AS base, (revenue * 100)::BIGINT - base AS rise
    FROM months
)
SELECT * EXCLUDE (base, rise),
    (sign(rise) * sign(base) * ((abs(rise) * 2000 + abs(base)) // nullif(2 * abs(base), 0)) * 0.1)::DECIMAL(26, 1)
        AS growth_pct
FROM cents
ORDER BY ALL
