-- Whether the latest run rejected more than a hundredth of its rows, in whole numbers.
SELECT run_id, step_name, rows_read, rows_rejected,
    rows_rejected::HUGEINT * 100 * sign(rows_read) > nullif(abs(rows_read), 0) AS should_alert
FROM run_audit
WHERE run_id = (SELECT max(run_id) FROM run_audit)
