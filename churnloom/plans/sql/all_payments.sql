-- The stored and the delivered payments.
SELECT *, false AS is_new FROM payments
UNION ALL BY NAME
SELECT * EXCLUDE (file_name, line_no), true AS is_new FROM csv_scan
