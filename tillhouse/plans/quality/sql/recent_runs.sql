-- The five runs with the highest ids.
SELECT * FROM run_audit QUALIFY rank() OVER (ORDER BY run_id DESC) <= 5 ORDER BY 1 DESC
