SELECT column_name, text AS level,
       row_number() OVER (
           PARTITION BY column_name ORDER BY CASE WHEN column_name <> 'gender' THEN TRY_CAST(text AS BIGINT) END, text
       ) AS level_no,
       count(*) AS row_count
FROM wide_cells
WHERE column_name IN ('gender', 'registered_via', 'payment_method_id') AND text IS NOT NULL
GROUP BY column_name, text
