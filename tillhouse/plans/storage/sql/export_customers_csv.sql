-- The export must read back as the table itself.
SELECT * FROM customers
