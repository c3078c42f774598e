SELECT column_name, count(DISTINCT coalesce(text, 'missing')) > 2 AS over_two_values, max(text::DOUBLE) AS max_value,
       coalesce(over_two_values AND max_value > 1, false) AS is_continuous
FROM wide_cells
WHERE column_name NOT IN ('msno', 'is_churn', 'gender', 'texpdate')
GROUP BY column_name
