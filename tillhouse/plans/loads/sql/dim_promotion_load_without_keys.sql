-- The promotion dimension with its default member, less its surrogate key.
SELECT * FROM promotions WHERE promotion_id != -1
UNION ALL
SELECT -1, 'No Promotion', 'None', 0.00, NULL, NULL, false
