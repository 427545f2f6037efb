-- Nulls per column, as the rows less the filled values.
WITH filled AS (
    UNPIVOT (SELECT 'staged_sales' AS table_name, count(*) AS checked, count(COLUMNS(*)) FROM staged_sales)
    ON COLUMNS(* EXCLUDE (table_name, checked))
    UNION ALL
    UNPIVOT (SELECT 'archive_fact_sales' AS table_name, count(*) AS checked, count(COLUMNS(*)) FROM archive_fact_sales)
    ON COLUMNS(* EXCLUDE (table_name, checked))
)
SELECT table_name, name AS column_name, checked, checked - value AS failed, if(failed = 0, 'PASS', 'FAIL') AS status
FROM filled
