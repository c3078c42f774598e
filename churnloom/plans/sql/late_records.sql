-- Each late usage record once, with NaN as null.
SELECT DISTINCT * REPLACE (CASE WHEN NOT isnan(total_secs) THEN total_secs END AS total_secs)
FROM late_logs
