-- Whether no fact load succeeded in the 26 hours before 2025-12-01 06:00 UTC.
SELECT (max(finished_at) > TIMESTAMPTZ '2025-11-30 04:00:00+00') IS NOT TRUE AS should_alert,
    max(finished_at) AS last_success
FROM run_audit
WHERE (step_name, status) = ('load_fact_sales', 'success')
