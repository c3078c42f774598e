SELECT * REPLACE (coalesce(nullif(gender, ''), 'unknown') AS gender)
FROM select_columns
WHERE is_churn IN (0, 1) AND COLUMNS(* EXCLUDE (gender)) IS NOT NULL
