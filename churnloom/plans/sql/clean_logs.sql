-- The usage logs with NaN as null.
SELECT * REPLACE (CASE WHEN NOT isnan(total_secs) THEN total_secs END AS total_secs)
FROM user_logs
