-- The distinct deliveries among the staged lines.
SELECT DISTINCT * EXCLUDE (received_at) FROM staged_sales
