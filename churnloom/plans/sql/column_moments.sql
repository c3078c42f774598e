SELECT column_name, count(text) AS value_count, avg(text::DOUBLE) AS mean, stddev_samp(text::DOUBLE) AS stddev
FROM wide_cells
WHERE column_name NOT IN ('msno', 'gender', 'texpdate')
GROUP BY column_name
