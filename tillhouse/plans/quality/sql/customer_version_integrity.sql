-- Faults per customer. Time is cut at every version's bounds, and each stretch counts the versions over it.
WITH spans AS (
    SELECT customer_id, valid_from, valid_to FROM archive_dim_customer WHERE valid_from < valid_to
), stretches AS (
    SELECT customer_id, day, lead(day) OVER (PARTITION BY customer_id ORDER BY day) - day AS days
    FROM (SELECT DISTINCT customer_id, unnest([valid_from, valid_to]) AS day FROM spans)
), depths AS (
    SELECT customer_id, day, days, count(*) FILTER (valid_from <= day AND day < valid_to) AS depth
    FROM stretches JOIN spans USING (customer_id)
    GROUP BY ALL
), coverage AS (
    SELECT customer_id, sum(days) FILTER (depth > 1) AS doubled, sum(days) FILTER (depth = 0) AS missed
    FROM depths
    GROUP BY ALL
), findings AS (
    SELECT customer_id, count(*) AS versions, count(*) FILTER (is_current) AS current_versions,
        count(*) FILTER (valid_to < valid_from) AS reversed_versions,
        ifnull(doubled, 0)::BIGINT AS overlap_days, ifnull(missed, 0)::BIGINT AS gap_days
    FROM archive_dim_customer LEFT JOIN coverage USING (customer_id)
    GROUP BY ALL
)
SELECT * FROM findings WHERE current_versions != 1 OR reversed_versions + overlap_days + gap_days > 0
