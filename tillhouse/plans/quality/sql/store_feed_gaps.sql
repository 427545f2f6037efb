-- Neighbouring arrivals of a store that lie at least 26 hours apart.
SELECT store_id, lag(recorded_at) OVER (PARTITION BY store_id ORDER BY recorded_at) AS gap_start,
    recorded_at AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds, count(*) AS backlog_orders
FROM store_orders
GROUP BY store_id, recorded_at
QUALIFY gap_seconds >= 26 * 3600
